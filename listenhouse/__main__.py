from listenhouse.cli import main

main()
