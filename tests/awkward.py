"""A small synthetic test dataset that is far dirtier than real data.

Values are sampled from short lists so that ties, duplicates and edge cases often coincide. The
data is skewed: one listener, track, album and artist each account for about a third of the rows.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from listenhouse.schemas import UNIT_FEATURES
from tests.builders import page, time_text

NAMES = [
    None,
    "",
    " ",
    "Song",
    "song ",
    " SONG",
    "Song\t",
    "é",
    "é",
    "～",
    "🎵",
    "a\nb",
]
RELEASE_DATES = [
    *(
        None,
        "2020",
        "2020-1",
        "2020-01",
        "2020-2-29",
        "1999-12-31",
        "0001",
        "1582-10-10",
    ),
    *(
        "",
        "0000",
        "20171",
        "2019-13",
        "2021-02-30",
        "2016-",
        "-07",
        "2020\n",
        " 2020",
        "٢٠٢٠",
    ),
]
EDGE_CASE_TIMES = [
    *(
        None,
        "2024-3-9t1:2:3.4z",
        "2024-03-10T02:30:00.120Z",
        "2024-03-10T02:30:00.120000Z",
    ),
    *(
        "1969-12-31T23:59:59.999999Z",
        "1970-01-01T00:10:00.0Z",
        "0001-01-01T00:00:00.0Z",
    ),
    *(
        "",
        "2024-03-09T10:00:00Z",
        "2024-03-09T10:00:00.1234567Z",
        "2024-03-09 10:00:00.1Z",
    ),
    *("2024-02-30T10:00:00.1Z", "2024-03-09T24:00:00.1Z", "2024-03-09T10:00:00.1Z\n"),
    *(
        "2024-03-09T10:00:00.1+05:30",
        "2024-03-09T23:50:00-00:30",
        "0001-01-01T00:00:00+01:00",
    ),
]
UNIT_VALUES = [0.0, 0.25, 0.5, 0.75, 1.0] * 12 + [None, -0.1, 1.5, math.nan, math.inf]
DURATIONS_MS = [
    None,
    0,
    -5,
    1_200_000,
    1_200_001,
    1_202_000,
    1_204_000,
    1_206_001,
    3_600_000,
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "<html>no answer</html>",
        "{}",
        "[]",
        "null",
        '[{"items": []}]',
        '{"items": null}',
    ),
    *('{"error": {"status": 429}}', '{"error": null}', '{"items": [], "error": 1}'),
    *(
        '{"Items": []}',
        '{"items": []} x',
        '{"items": []}{"items": []}',
        "{'items': []}",
    ),
    *('{"items": {}}', '{"items": "none", "error": "busy"}', '{"items": [null, {}]}'),
]
# Shortly before daylight saving time starts in New York.
START = datetime(2024, 3, 9, 22)


class _DataGenerator(Random):
    def id(self, prefix: str, count: int) -> str | None:
        edge_case_ids = [None, "", f"{prefix.upper()}1", f"{prefix}1 "]
        regular_ids = [f"{prefix}{i}" for i in range(1, count)]
        return (
            f"{prefix}0"
            if self.random() < 1 / 3
            else self.choice(regular_ids + edge_case_ids)
        )

    def mostly(self, value: object) -> object:
        return value if self.random() < 0.93 else None

    def time(self) -> datetime:
        days = self.choice([0, 0, 0, 1, 2, 5])
        minutes = 10 * self.randrange(40)
        return START + timedelta(
            days, minutes=minutes, milliseconds=self.choice([0, 0, 0, 1])
        )

    def time_text(self) -> str | None:
        return (
            self.choice(EDGE_CASE_TIMES)
            if self.random() < 0.15
            else time_text(self.time())
        )

    def day(self) -> date:
        return date(2024, 3, self.choice([9, 10, 10, 11, 12]))

    def features(self) -> dict:
        return {name: self.choice(UNIT_VALUES) for name in UNIT_FEATURES} | {
            "tempo": self.choice([None, 0.0, 90.5, 120.0, 120.0, math.nan, -math.inf]),
            "key": self.choice([None, -2, -1, 0, 11, 11, 12]),
            "duration_ms": self.choice(DURATIONS_MS),
        }

    def artist(self) -> tuple:
        return self.id("ar", 14), self.choice(NAMES), self.mostly("artist")

    def album(self) -> tuple:
        album_type = self.choice([None, "album", "single"])
        return (
            self.id("al", 20),
            self.choice(NAMES),
            self.choice(RELEASE_DATES),
            album_type,
        )

    def track(self) -> tuple:
        popularity = self.choice([None, 0, 50, 50, 50, 100])
        return self.id("t", 40), self.choice(NAMES), popularity, self.mostly("track")

    def play(self) -> tuple:
        play_id = "p0" if self.random() < 0.2 else f"p{self.randrange(400)}"
        return play_id, self.id("t", 40), self.id("al", 20), self.id("ar", 14)

    def item(self) -> dict | None:
        artists = [
            self.mostly(dict(zip(("id", "name", "type"), self.artist())))
            for _ in range(self.choice([0, 1, 1, 1, 1, 3]))
        ]
        album = dict(zip(("id", "name", "release_date", "album_type"), self.album()))
        track = dict(zip(("id", "name", "popularity", "type"), self.track()))
        track["album"] = self.mostly(album | {"artists": self.mostly(artists)})
        return self.mostly({"played_at": self.time_text(), "track": self.mostly(track)})

    def items(self) -> list:
        return [self.item() for _ in range(self.choice([0, 1, 4, 12, 20]))]

    def page(self, page_id: int) -> dict:
        fetched_at = self.time()
        listener_id = self.choice([1, 1, 1, 2, 3, 4, 5, 6, -7])
        if page_id % 4 == 0:
            boundary_items = [{"played_at": time_text(fetched_at)}] * self.choice(
                [49, 50, 51]
            )
            return page(
                page_id,
                boundary_items,
                listener_id + 100,
                fetched_at + timedelta(self.randrange(2)),
            )
        return page(page_id, self.mostly(self.items()), listener_id, fetched_at)

    def body(self) -> str:
        options = {
            "indent": self.choice([None, 1]),
            "ensure_ascii": self.random() < 0.5,
        }
        text = json.dumps({"next": None, "items": self.items(), "limit": 50}, **options)
        return text if self.random() < 0.7 else text[: -self.choice([1, 15, 40])]

    def repeated(self, rows: list) -> list:
        return self.sample(rows + rows[::4], len(rows + rows[::4]))


def generate_tables() -> dict[str, list]:
    """Generate deterministic rows for every table."""
    gen = _DataGenerator(7)

    def generate_rows(count: int, row_factory) -> list:
        return gen.repeated([row_factory() for _ in range(count)])

    def make_dim_album() -> tuple:
        album_id, name, _, album_type = gen.album()
        return (
            album_id,
            name,
            gen.choice([None, date(1999, 12, 31), date(2000, 1, 1)]),
            album_type,
        )

    def make_played_at() -> datetime | None:
        return gen.mostly(gen.time() - timedelta(gen.choice([0, 7, 28, 40, 120])))

    bodies = EDGE_CASE_BODIES + [gen.body() for _ in range(20)]
    lookups = [
        {"lookup_id": lookup_id, "fetched_at": START + timedelta(gen.randrange(3))}
        | {"id": gen.id("t", 50)}
        | (gen.mostly(gen.features()) or {})
        for lookup_id in range(120)
    ]
    return {
        "history_pages": [gen.page(page_id) for page_id in range(120)],
        "history_responses": gen.repeated(
            [(n, 1, gen.time(), body) for n, body in enumerate(bodies)]
        ),
        "audio_features": lookups,
        "staged_albums": generate_rows(90, lambda: (*gen.album(), gen.day())),
        "staged_artists": generate_rows(
            40, lambda: (*gen.artist(), gen.day() - timedelta(1))
        ),
        "staged_tracks": generate_rows(
            90, lambda: (*gen.track(), *gen.features().values(), gen.day())
        ),
        "staged_plays": generate_rows(
            200, lambda: (*gen.play(), gen.time_text(), gen.day())
        ),
        "dim_albums": generate_rows(20, make_dim_album),
        "dim_artists": generate_rows(14, gen.artist),
        "dim_tracks": generate_rows(
            70, lambda: (*gen.track(), *gen.features().values())
        ),
        "fct_plays": generate_rows(400, lambda: (*gen.play(), make_played_at())),
    }
