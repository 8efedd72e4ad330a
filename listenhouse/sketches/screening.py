"""A persisted Bloom filter of a table's ids that identifies most new ids as definitely new."""

from pyspark.sql import DataFrame

from listenhouse.entities import Entity
from listenhouse.operators import bloom
from listenhouse.sources.warehouse import FolderWarehouse

# Rebuild the filter once the table exceeds the filter's capacity by this factor.
GROWTH_FACTOR = 1.2


class IdBloomFilter:
    """A Bloom filter of the ids in an entity's table, using just over three bytes per row."""

    def __init__(self, warehouse: FolderWarehouse, entity: Entity):
        self._key = entity.key
        self._table = warehouse.table(entity.table)
        self._filter = warehouse.table(f"summary_{entity.table}")

    def refresh(self) -> None:
        """Update the filter to the current table version, processing appends incrementally."""
        table_version = self._table.current()
        filter_version = self._filter.current() if self._filter.exists() else None
        indexed_folders = (
            filter_version.properties["folders"] if filter_version else None
        )
        if indexed_folders == table_version.folders:
            return

        existing_df = self._table.read(table_version)
        required_words = max(
            existing_df.count() // bloom.KEYS_PER_WORD, bloom.MIN_WORDS
        )
        if (
            filter_version
            and required_words <= GROWTH_FACTOR * filter_version.properties["words"]
            and table_version.extends(indexed_folders)
        ):
            num_words = filter_version.properties["words"]
            delta_filter = bloom.summarize(
                self._table.read(table_version.without(indexed_folders)),
                self._key,
                num_words,
            )
            updated_filter = bloom.merge(
                self._filter.read(filter_version).union(delta_filter)
            )
        else:
            num_words = required_words
            updated_filter = bloom.summarize(existing_df, self._key, num_words)
        self._filter.overwrite(
            updated_filter, {"words": num_words, "folders": table_version.folders}
        )

    def screen(self, staged_df: DataFrame) -> DataFrame:
        """Return distinct staged ids with a `maybe_stored` flag; false means definitely new."""
        self.refresh()
        filter_version = self._filter.current()
        ids = staged_df.select(*self._key).distinct()
        probed = bloom.probe(
            ids,
            self._filter.read(filter_version),
            self._key,
            filter_version.properties["words"],
        )
        return probed.withColumnRenamed("maybe_held", "maybe_stored")
