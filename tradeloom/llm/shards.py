"""Compute corpus-wide totals for each document's hashed keys, such as its n-gram counts.

An explode, group-by and join would shuffle a row with a document id three times for every word. Instead, the
corpus is materialized once as small shards. Each shard sends its distinct keys, pre-aggregated and packed into
arrays, to hash buckets. Each bucket aggregates them and responds in request order, so responses can omit the keys.

There are as many buckets as senders, so a bucket receives about one shard's worth of keys, and a hot key costs one
entry per sender. Above `MOST_SENDERS`, aggregation is hierarchical: shards are grouped by a `team` column, and each
(team, bucket) pair relays its subtotals as a single sender. This bounds the bucket size and keeps the arrays from
shrinking to single keys, without affecting the totals.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import HashGroups, lengths_to_offsets, changes, group_hashes
from tradeloom.llm.tasks import (
    Columns,
    binary_column,
    binary_values,
    map_cogroups,
    map_groups,
    map_parts,
    materialize_large,
)
from tradeloom.session import shuffle_partitions

SHARD_BYTES = 4 * 2**20

# Maximum fan-in per bucket. One aggregation level handles 128 GiB of text, and two handle 4 PiB.
MOST_SENDERS = 2**15

_MESSAGE_SCHEMA = "sender bigint, bucket bigint, numbers binary, width bigint"
_REQUEST_SCHEMA = f"{_MESSAGE_SCHEMA}, keys binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, grand_total bigint, keys_in_use bigint"

KeyValueExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def _serialize_shard(rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return {"payload": [sink.getvalue().to_pybytes()]}


def _deserialize_shard(shard: pa.RecordBatch | pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(shard["payload"][0].as_py(), options=options).read_all()


def _pack_integers(values: np.ndarray, bounds: np.ndarray) -> Columns:
    """Pack integer slices into the binary `numbers` column, using the smallest byte `width` that fits all values."""
    max_magnitude = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    downcast = values.astype(np.min_scalar_type(~max_magnitude))
    return {
        "numbers": binary_column(downcast, bounds),
        "width": np.full(len(bounds) - 1, downcast.itemsize),
    }


def _unpack_integers(messages: pa.Table) -> np.ndarray:
    slices = zip(messages["numbers"].to_pylist(), messages["width"].to_pylist())
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *(np.frombuffer(raw, f"i{width}") for raw, width in slices),
        ]
    )


def _build_requests(
    sender: pa.Scalar, keys: np.ndarray, values: np.ndarray, buckets: int
) -> Columns:
    """Build one request per non-empty bucket. Buckets are key ranges, so a multiple of `buckets` subdivides each."""
    bucket_ids = (((keys >> 32) * np.uint64(buckets)) >> 32).view(np.int64)
    starts = np.flatnonzero(changes(bucket_ids))
    bounds = np.append(starts, len(keys))
    return {
        "sender": np.full(len(starts), sender.as_py()),
        "bucket": bucket_ids[starts],
        "keys": binary_column(keys, bounds),
        **_pack_integers(values, bounds),
    }


def _aggregate_requests(
    combine: np.ufunc, asks: pa.Table
) -> tuple[HashGroups, np.ndarray]:
    """Group a bucket's requests by key, and return the groups with a row of totals per distinct key."""
    groups = group_hashes(binary_values(asks["keys"], np.uint64))
    values = _unpack_integers(asks).reshape(len(groups.order), -1)
    return groups, np.column_stack(
        [combine.reduceat(column[groups.order], groups.starts) for column in values.T]
    )


def _build_responses(
    asks: pa.Table, groups: HashGroups, totals: np.ndarray, **summary: int
) -> Columns:
    """Build one response per request. Only the first carries the bucket's `summary`."""
    bounds = lengths_to_offsets(pc.binary_length(asks["keys"]).to_numpy() // 8)
    return {
        "sender": asks["sender"],
        "bucket": asks["bucket"],
        **_pack_integers(
            np.column_stack([groups.share_out(column) for column in totals.T]), bounds
        ),
        **{
            name: (np.arange(len(asks)) == 0) * value for name, value in summary.items()
        },
    }


def _respond_directly(combine: np.ufunc, asks: pa.Table) -> Columns:
    groups, totals = _aggregate_requests(combine, asks)
    return _build_responses(
        asks,
        groups,
        totals,
        grand_total=totals[:, 0].sum(),
        keys_in_use=np.count_nonzero(totals[:, 0]),
    )


def _relay_requests(combine: np.ufunc, buckets: int, asks: pa.Table) -> Columns:
    groups, subtotals = _aggregate_requests(combine, asks)
    return _build_requests(asks["team"][0], groups.keys, subtotals, buckets)


def _relay_responses(asks: pa.Table, answers: pa.Table) -> Columns:
    groups = group_hashes(binary_values(asks["keys"], np.uint64))
    totals = _unpack_integers(answers.sort_by("part")).reshape(len(groups.keys), -1)
    summary = {
        name: pc.sum(answers[name]).as_py() for name in ("grand_total", "keys_in_use")
    }
    return _build_responses(asks, groups, totals, **summary)


def _process_requests(
    asks: DataFrame, combine: np.ufunc, num_senders: int, buckets: int
) -> DataFrame:
    if num_senders <= MOST_SENDERS:
        return map_groups(
            asks.groupBy("bucket"),
            partial(_respond_directly, combine),
            _RESPONSE_SCHEMA,
        )
    num_groups = math.ceil(num_senders / MOST_SENDERS)
    splits_per_bucket = min(num_groups, MOST_SENDERS)
    grouped_requests = asks.withColumn(
        "team", F.pmod(F.xxhash64("sender"), num_groups)
    ).groupBy("team", "bucket")
    relayed_df = map_groups(
        grouped_requests,
        partial(_relay_requests, combine, buckets * splits_per_bucket),
        _REQUEST_SCHEMA,
    )
    responses_df = _process_requests(
        relayed_df, combine, num_groups, buckets * splits_per_bucket
    ).selectExpr(
        "sender AS team",
        "bucket AS part",
        f"bucket div {splits_per_bucket} AS bucket",
        "* EXCEPT (sender, bucket)",
    )
    return map_cogroups(
        grouped_requests,
        responses_df.groupBy("team", "bucket"),
        _relay_responses,
        _RESPONSE_SCHEMA,
    )


class Shards:
    """Rows with a `text` column, materialized as shards of about `shard_bytes` so task retries see the same shards."""

    def __init__(self, rows: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        serialized_df = map_parts(
            rows, _serialize_shard, "payload binary", limit=shard_bytes
        )
        self.table = materialize_large(
            serialized_df.withColumn("sender", F.monotonically_increasing_id()),
            "shards",
        )
        self.count = self.table.count()

    def tally(
        self, extract_entries: KeyValueExtractor, combine: np.ufunc = np.add
    ) -> DataFrame:
        """Aggregate the entries of all shards by key, and materialize each shard's totals for `apply`.

        `extract_entries` returns a shard's distinct unsigned keys in ascending order, with an integer or a row of
        integers per key. In the result, `grand_total` sums to the total over all keys, and `keys_in_use` sums to
        the number of keys with a non-zero total.
        """
        num_buckets = min(
            max(self.count, shuffle_partitions(self.table.sparkSession)), MOST_SENDERS
        )

        def build_shard_requests(shard: pa.RecordBatch) -> Columns:
            return _build_requests(
                shard["sender"][0],
                *extract_entries(_deserialize_shard(shard)),
                num_buckets,
            )

        requests_df = map_parts(
            self.table, build_shard_requests, _REQUEST_SCHEMA, by="payload", limit=1
        )
        return materialize_large(
            _process_requests(requests_df, combine, self.count, num_buckets), "totals"
        )

    def apply(
        self, func: Callable[..., Columns], columns: str, tallies: Sequence[DataFrame]
    ) -> DataFrame:
        """Call `func(rows, *totals)` on each shard, passing one flat array per `tally` result, in key order."""
        num_tallies = len(tallies)

        def process_shard(shard: pa.Table, answers: pa.Table) -> Columns:
            responses = [
                answers.filter(pc.equal(answers["tally"], i)).sort_by("bucket")
                for i in range(num_tallies)
            ]
            return func(_deserialize_shard(shard), *map(_unpack_integers, responses))

        indexed_dfs = (df.withColumn("tally", F.lit(i)) for i, df in enumerate(tallies))
        grouped_responses = reduce(DataFrame.union, indexed_dfs).groupBy("sender")
        return map_cogroups(
            self.table.groupBy("sender"), grouped_responses, process_shard, columns
        )
