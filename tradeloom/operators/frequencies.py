"""Weighted sampling from a table's empirical distribution."""

import copy
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.copies import repeat_rows
from tradeloom.operators.joins import attach_summary, skew_join
from tradeloom.operators.ordering import NUMBER, number_in_groups, running_totals
from tradeloom.sources.scratch import materialize


class Frequencies:
    """Empirical joint distribution of `columns`, conditional on the `given` columns.

    Within each `given` group, every value combination is assigned an integer range as long as its count, and sampling
    picks one integer. The integers are bucketed into as many cells as there are combinations, so an equi-join on the
    cell finds the matching range in two comparisons on average. The materialized table has at most twice as many
    rows as there are combinations.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], given: Sequence[str]
    ) -> None:
        self.columns = list(columns)
        self.given = list(given)
        counts = materialize(
            df.groupBy(*given, *columns).agg(F.count("*").alias("_count")), "counts"
        )
        totals = counts.groupBy(*given).agg(
            F.sum("_count").alias("_total"), F.ceil(F.avg("_count")).alias("_width")
        )
        self._totals = materialize(totals, "totals")
        if given:
            cumulative_counts = number_in_groups(counts, given, columns, "_count")
        else:
            cumulative_counts, _ = running_totals(
                counts, columns, **{NUMBER: F.col("_count")}
            )
        ranges = (
            self._with_totals(cumulative_counts)
            .selectExpr("*", f"{NUMBER} - _count AS _first", f"{NUMBER} - 1 AS _last")
            .selectExpr("*", "_last div _width - _first div _width + 1 AS _cells")
        )
        cell_id = F.expr("_first div _width + _step - 1 AS _cell")
        cells = repeat_rows(ranges, "_cells", "_step").select(
            *given, *columns, "_first", "_last", cell_id
        )
        self._cells = materialize(cells, "cells")

    def with_details(self, enrich: Callable[[DataFrame], DataFrame]) -> "Frequencies":
        """Return a copy of this distribution whose samples also include the columns added by `enrich`.

        `enrich` is applied to the table of `columns` combinations, which avoids an extra join on the sampled rows.
        """
        enriched = copy.copy(self)
        enriched._cells = enrich(self._cells)
        return enriched

    def draw(
        self,
        df: DataFrame,
        random_bits: Column,
        expand: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add `columns`, sampled conditional on each row's `given` values. Unseen `given` values produce nulls.

        `expand` explodes each row into several that are sampled independently. It is applied as late as possible.
        """
        with_totals = self._with_totals(df)
        sampled = (
            (expand(with_totals) if expand else with_totals)
            .withColumn("_drawn", F.pmod(random_bits, "_total"))
            .withColumn("_cell", F.expr("_drawn div _width"))
        )
        in_range = F.expr("_drawn BETWEEN _first AND _last")
        joined = skew_join(
            sampled,
            self._cells,
            [*self.given, "_cell"],
            "left",
            in_range,
            nulls_match=True,
        )
        return joined.drop("_total", "_width", "_drawn", "_cell", "_first", "_last")

    def _with_totals(self, df: DataFrame) -> DataFrame:
        if not self.given:
            return attach_summary(df, self._totals)
        return skew_join(df, self._totals, self.given, "left", nulls_match=True)
