"""Pack tokenised documents into as few training sequences as possible without splitting them.

Only documents longer than a sequence are split. Spark computes a histogram of piece lengths, with
at most `capacity` entries, and `linear_grouping` builds the packing plan from that alone. A
range-partitioned sort then assigns row numbers, which handles skew even when a third of the pieces
have the same length. Each piece's sequence and offset are derived from its row number.
"""

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
)

from payledger.functions import alias_columns
from payledger.llm.arrays import count_below
from payledger.llm.bpe import ID_BYTES, encode_texts
from payledger.llm.documents import broadcast_if_small
from payledger.llm.linear_grouping import Run, plan_runs
from payledger.operators.ordering import with_row_number
from payledger.session import new_checkpoint_path

SEQUENCE_CAPACITY = 4096
END_OF_DOCUMENT_ID = 1
MAX_SIZE_GROUPS = 256
LARGE_PIECE_FRACTION = 1 / 3

_SLOT_TYPE = pa.struct(
    {name: pa.int64() for name in ("first", "sequence", "copies", "offset")}
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    end_token_id: int = END_OF_DOCUMENT_ID,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise each row, append `end_token_id` and split the ids into pieces of `capacity` tokens.

    The last piece may be shorter. Returns `doc_id`, `piece` (zero-based), `start` (offset in the
    document), `length` and `ids`. An empty or null text yields one piece containing only
    `end_token_id`. Duplicate rows and null document ids are preserved.
    """
    terminated_ids = concat("ids", lit(end_token_id.to_bytes(ID_BYTES, "little")))
    df = encode_texts(docs, vocabulary=vocabulary).withColumn("ids", terminated_ids)
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")
    starts = posexplode(sequence(lit(0), num_tokens - 1, lit(capacity))).alias(
        "piece", "start"
    )
    length = least(num_tokens - col("start"), lit(capacity))
    ids = substring("ids", col("start") * ID_BYTES + 1, capacity * ID_BYTES)
    df = df.select("doc_id", "ids", starts)
    return df.select("doc_id", "piece", "start", *alias_columns(length=length, ids=ids))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_size_groups: int = MAX_SIZE_GROUPS,
    large_fraction: float = LARGE_PIECE_FRACTION,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, with no gaps between pieces.

    Pieces longer than `large_fraction` of the capacity are rounded to at most `max_size_groups`
    sizes. Pieces of equal length, including duplicates, are placed in input order. A piece whose
    `length` is null or outside [1, `capacity`] gets nulls. Existing `sequence_id` and `offset`
    columns are replaced; all others pass through. The pieces are checkpointed as Parquet in the
    session's shared directory.
    """
    spark = pieces.sparkSession
    checkpoint_path = new_checkpoint_path(pieces.sparkSession, "pieces")
    pieces = pieces.drop("sequence_id", "offset")
    pieces = pieces.select(
        *alias_columns(piece=struct("*"), row=monotonically_increasing_id())
    )
    pieces.write.parquet(checkpoint_path, compression="zstd")
    pieces = spark.read.schema(pieces.schema).parquet(checkpoint_path)

    lengths = pieces.select("row", "piece.length").filter(
        col("length").between(1, capacity)
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    slots = spark.createDataFrame(
        _assign_sequence_slots(
            plan_runs(histogram, capacity, max_size_groups, large_fraction)
        )
    )
    numbered = with_row_number(lengths, ["length", "row"]).join(
        broadcast(slots), "length"
    )
    slot = col("slots")[count_below(col("slots.first"), col("position") + 1) - 1]
    numbered = numbered.select("row", "length", "position", inline(array(slot)))
    index_in_slot = col("position") - col("first")
    assignments = numbered.select(
        "row",
        (col("sequence") + call_function("div", index_in_slot, col("copies"))).alias(
            "sequence_id"
        ),
        (col("offset") + index_in_slot % col("copies") * col("length")).alias("offset"),
    )
    assignments = broadcast_if_small(assignments, sum(histogram.values()))
    return pieces.join(assignments, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    by_sequence = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = alias_columns(ids=ids, doc_ids="parts.doc_id", offsets="parts.offset")
    return by_sequence.agg(sorted_pieces.alias("parts")).select("sequence_id", *columns)


def _assign_sequence_slots(runs: Iterable[Run]) -> pa.Table:
    """Build a lookup table of slots per length, for pieces numbered from 1 in length order.

    Each slot assigns pieces, starting at row number `first`, to consecutive sequences starting at
    `sequence`. Each sequence holds `copies` adjacent pieces starting at `offset`. A plan has a few
    runs per length and each run has fewer than sqrt(2 * capacity) distinct lengths, so the table
    size is bounded by the capacity alone.
    """
    slots_by_length = defaultdict(list)
    sequence_id = 0
    for run in runs:
        offset = 0
        for length, copies in sorted(run.contents.items(), reverse=True):
            slots_by_length[length].append(
                (run.sequences * copies, sequence_id, copies, offset)
            )
            offset += length * copies
        sequence_id += run.sequences
    lengths = sorted(slots_by_length)
    first_position = 1
    for length in lengths:
        for index, (num_pieces, *placement) in enumerate(slots_by_length[length]):
            slots_by_length[length][index] = (first_position, *placement)
            first_position += num_pieces
    slots = pa.array(
        [slots_by_length[length] for length in lengths], pa.list_(_SLOT_TYPE)
    )
    return pa.table({"length": pa.array(lengths, pa.int64()), "slots": slots})
