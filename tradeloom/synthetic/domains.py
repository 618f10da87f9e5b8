"""Categorical value domains observed in real blocks, and uniform sampling from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.draws import ROW_KEY, Draws
from tradeloom.operators.copies import with_row_key
from tradeloom.operators.ordering import (
    GROUP_SIZE,
    NUMBER,
    NumberedRows,
    number_in_groups,
)
from tradeloom.operators.sampling import pick, pick_in_group
from tradeloom.sources.scratch import materialize

# Categorical columns that are sampled independently of all other columns.
INDEPENDENT_CATEGORY_COLUMNS = (
    "tier",
    "execution_type",
    "salesperson_name",
    "settlement_depository",
    "currency",
)

# Maps each domain name to the block columns whose value combinations it holds.
DOMAINS = {
    **{
        column: (column,)
        for column in ("trading_desk", "trader_name", *INDEPENDENT_CATEGORY_COLUMNS)
    },
    "desk_product": ("trading_desk", "base_product"),
    "product_tree": ("asset_class", "base_product", "sub_product"),
}

_VALUE_COLUMNS = ("value_1", "value_2", "value_3")


def count_domain_values(blocks: DataFrame) -> DataFrame:
    """Count blocks (`n_blocks`) per distinct value of every domain, including nulls, in a single scan."""

    def format_stack_row(name: str, columns: Sequence[str]) -> str:
        return ", ".join(
            [
                f"'{name}'",
                *columns,
                *["string(NULL)"] * (len(_VALUE_COLUMNS) - len(columns)),
            ]
        )

    stack_args = ", ".join(
        format_stack_row(name, columns) for name, columns in DOMAINS.items()
    )
    stacked = blocks.selectExpr(
        f"stack({len(DOMAINS)}, {stack_args}) AS (domain_name, {', '.join(_VALUE_COLUMNS)})"
    )
    return stacked.groupBy(stacked.columns).agg(F.count("*").alias("n_blocks"))


class Domains:
    """The value domains of a block table, indexed once. Values are sampled uniformly, regardless of frequency."""

    def __init__(self, blocks: DataFrame) -> None:
        values = count_domain_values(blocks).withColumn(
            "product", F.expr("if(domain_name = 'product_tree', value_2, NULL)")
        )
        self._values = materialize(
            number_in_groups(values, ["domain_name", "product"], _VALUE_COLUMNS),
            "domains",
        )
        self._sizes = dict(self._values.groupBy("domain_name").count().collect())

    def numbered(self, name: str, *extra_columns: str) -> NumberedRows:
        """Return the numbered values of one domain, aliased to their block column names."""
        columns = [
            f"{value} AS {column}"
            for value, column in zip(_VALUE_COLUMNS, DOMAINS[name])
        ]
        df = self._values.filter(f"domain_name = '{name}'").selectExpr(
            *columns, NUMBER, *extra_columns
        )
        return NumberedRows(df, self._sizes.get(name, 0))

    def draw(self, df: DataFrame, draws: Draws, *names: str) -> DataFrame:
        """Add an independently sampled value from each named domain."""
        for name in names:
            df = pick(df, self.numbered(name), draws.bits(name))
        return df

    def draw_for_product(self, df: DataFrame, draws: Draws) -> DataFrame:
        """Sample an `asset_class` and `sub_product` observed with the row's `base_product`; nulls if it is null."""
        product_hierarchy = self.numbered("product_tree", GROUP_SIZE).rows
        return pick_in_group(
            df, product_hierarchy, ["base_product"], draws.bits("product_tree")
        )


def resample_categories(blocks: DataFrame, domains: Domains, seed: int) -> DataFrame:
    """Replace each block's staff and categories with random observed values consistent with its product."""
    draws = Draws(seed, "redraw")
    keyed = with_row_key(
        blocks.drop(
            "asset_class", "sub_product", "trader_name", *INDEPENDENT_CATEGORY_COLUMNS
        )
    )
    return domains.draw(
        domains.draw_for_product(keyed, draws),
        draws,
        "trader_name",
        *INDEPENDENT_CATEGORY_COLUMNS,
    ).drop(ROW_KEY)
