"""Enrich ratings with movie catalogue and calendar features."""

from __future__ import annotations

from copy import copy
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import local_day_of_week, local_year
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.functions.text import release_year
from halfstar.operators.lookup import KeyedTable, lookup, move_lookup_columns_last
from halfstar.operators.staging import checkpoint
from halfstar.sources.colocated import SALT_COLUMN, Colocation, read_colocated
from halfstar.sources.results import Results

FEATURE_COLUMNS = (*RATING_COLUMNS, "title", "genres", "release_year", "age", "dow")
MOVIE_KEY = ("movie_id",)

_ATTRIBUTES_NAME = "movie_attributes"


def with_calendar_features(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``age`` and ``dow`` from ``ts`` and ``release_year``."""
    return df.withColumns(
        {
            "age": local_year("ts", time_zone) - F.col("release_year"),
            "dow": local_day_of_week("ts", time_zone),
        }
    )


class Catalogue:
    """Lookups into a dimension table with one row per ``movie_id``, with ``title`` and ``genres``.

    Titles are long and models only need the release year. The year is therefore parsed once per
    movie, and titles are joined only for display.

    ``store`` must be specific to this set of movies. A catalogue too large to broadcast is saved
    there, bucketed by key, for small-batch lookups. Given the ``colocation`` of stored ratings, it
    is also saved with matching buckets, so those ratings are enriched without a shuffle.
    """

    def __init__(
        self,
        movies: DataFrame,
        store: Results | None = None,
        colocation: Colocation | None = None,
    ) -> None:
        self.movies = movies
        self.store = store
        self.colocation = colocation

    @classmethod
    def of_attributes(
        cls, attributes: KeyedTable, movies: DataFrame | None = None
    ) -> Catalogue:
        """Create a catalogue from precomputed attributes. Without ``movies`` it has no titles."""
        catalogue = cls(attributes.frame if movies is None else movies)
        catalogue.attributes = attributes
        return catalogue

    @cached_property
    def attributes(self) -> KeyedTable:
        """Lookup table of ``genres`` and ``release_year`` by movie."""
        if not (self.store and self.store.has(_ATTRIBUTES_NAME)):
            table = self._with_year("genres")
            if table.fits_broadcast or not self.store:
                return table
            self.store.provide(_ATTRIBUTES_NAME, table.save)
        return KeyedTable.load(self.store.spark, self.store.current(_ATTRIBUTES_NAME))

    @cached_property
    def entries(self) -> KeyedTable:
        """Lookup table of ``title`` and ``genres`` by movie."""
        return KeyedTable.measure(
            self.movies.select("movie_id", "title", "genres"), ["movie_id"]
        )

    def with_features(
        self,
        df: DataFrame,
        time_zone: str = "UTC",
        titles: bool = False,
        along: KeyedTable | None = None,
    ) -> DataFrame:
        """Add ``genres``, ``release_year``, ``age`` and ``dow`` from ``movie_id`` and ``ts``.

        ``age`` is the year of ``ts`` in ``time_zone`` minus the release year, with no correction.
        It is null if the title has no year or the movie is not in the catalogue. With ``titles``
        the same join also adds ``title``. ``along`` is another table keyed by movie, joined
        without an extra shuffle.
        """
        is_colocated = self.colocation and SALT_COLUMN in df.columns
        join_fn = self._join_in_buckets if is_colocated else self._look_up
        return with_calendar_features(join_fn(df, titles, along), time_zone)

    def with_tables(
        self, df: DataFrame, *tables: KeyedTable, titles: bool = False
    ) -> DataFrame:
        """Add the features and join lookup tables, which may be keyed on those features.

        If most rows get their features by broadcast, shuffle joins that need no features run
        first, so that they shuffle narrower rows.
        """
        movie_table = next((table for table in tables if table.keys == MOVIE_KEY), None)
        other_tables = [table for table in tables if table is not movie_table]
        early_tables = [
            t
            for t in other_tables
            if not t.fits_broadcast and set(t.keys) <= set(df.columns)
        ]
        if early_tables and not self._mostly_broadcasts(df, titles, movie_table):
            early_tables = []
        enriched_df = self.with_features(
            lookup(df, *early_tables), titles=titles, along=movie_table
        )
        for table in (
            table
            for table in other_tables
            if not any(table is joined for joined in early_tables)
        ):
            needs_features = not set(table.keys) <= set(df.columns)
            enriched_df = lookup(
                enriched_df, table, like=None if needs_features else df
            )
        return (
            move_lookup_columns_last(enriched_df, *other_tables)
            if early_tables
            else enriched_df
        )

    def narrowed_to(self, batch_df: DataFrame) -> Catalogue:
        """Prune the catalogue to the movies in a small batch, so the lookup needs no shuffle."""
        return Catalogue.of_attributes(
            self.attributes.narrowed_to(batch_df), self.movies
        )

    def asked_like(self, table: KeyedTable) -> Catalogue:
        """Return a catalogue that reuses the key frequency statistics of a table keyed by movie."""
        if self.colocation:
            return self
        catalogue = copy(self)
        catalogue.attributes = replace(
            self.attributes, frequent=table.frequent, demand=table.demand
        )
        return catalogue

    def with_few_titles(self, df: DataFrame) -> DataFrame:
        """Add ``title`` to a top-k result, reading only the matching movies from the catalogue."""
        top_k_df = checkpoint(df)
        movie_filter = F.col("movie_id").isin(
            [row.movie_id for row in top_k_df.collect()]
        )
        return lookup(
            top_k_df, Catalogue(self.movies.where(movie_filter)).entries.select("title")
        )

    def _mostly_broadcasts(
        self, df: DataFrame, titles: bool, along: KeyedTable | None
    ) -> bool:
        if self.colocation and SALT_COLUMN in df.columns:
            return False
        return all(
            t.fits_broadcast or t.popular_from for t in self._by_movie(titles, along)
        )

    def _by_movie(self, titles: bool, along: KeyedTable | None) -> list[KeyedTable]:
        catalogue_table = self._titled if titles else self.attributes
        if not along:
            return [catalogue_table]
        if along.fits_broadcast or catalogue_table.fits_broadcast:
            return [
                replace(catalogue_table, frequent=along.frequent, demand=along.demand),
                along,
            ]
        return [catalogue_table.beside(along)]

    def _look_up(
        self, df: DataFrame, titles: bool, along: KeyedTable | None
    ) -> DataFrame:
        return lookup(df, *self._by_movie(titles, along))

    def _join_in_buckets(
        self, df: DataFrame, titles: bool, along: KeyedTable | None
    ) -> DataFrame:
        catalogue_df = self._in_buckets if titles else self._in_buckets.drop("title")
        enriched_df = self.colocation.join(df, catalogue_df)
        if along and not along.fits_broadcast:
            return self.colocation.join(enriched_df, along.frame)
        return lookup(enriched_df, along) if along else enriched_df

    @cached_property
    def _in_buckets(self) -> DataFrame:
        write_fn = partial(
            self.colocation.write_dimension, self._dated("title", "genres")
        )
        path = self.colocation.place_in(self.store).provide("catalogue", write_fn)
        return read_colocated(self.store.spark, path)

    @cached_property
    def _titled(self) -> KeyedTable:
        return self._with_year("title", "genres")

    def _with_year(self, *columns: str) -> KeyedTable:
        return KeyedTable.compute(self._dated(*columns), MOVIE_KEY)

    def _dated(self, *columns: str) -> DataFrame:
        return self.movies.select(
            "movie_id", *columns, release_year("title").alias("release_year")
        )
