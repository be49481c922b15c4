"""Format conversations as prefix-target training examples using only built-in Spark functions.

Each turn is rendered as `<turn>role<text>content</turn>` plus a newline. If a role or text contains
one of these three markers, with or without backslashes after its `<`, it is escaped by inserting
one more backslash there. This prevents marker injection and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    lead,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from duebook.functions import ColumnLike
from duebook.llm.corpus import get_shuffle_partitions, clean_text
from duebook.operators.joins import lookup
from duebook.operators.ordering import SlicedGroups
from duebook.sources.scratch import materialize

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"

# Soft limit on characters per output row. A single turn is never split, however long it is.
PART_CHARS = 1 << 20

# Examples whose total size exceeds this many full parts are distributed across tasks.
_PARTS_PER_LANE = 16

_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]


def escape(text: ColumnLike) -> Column:
    """Escape all chat template markers in the text."""
    return regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: ColumnLike) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<$1")


def parse_turns(formatted: ColumnLike) -> Column:
    """Parse formatted text into an array of structs with unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, BODY, 1)
        text = substring_index(turn, BODY, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        regexp_extract_all(formatted, lit(f"(?s){OPEN}(.*?){CLOSE}")), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text selected by the loss mask of a `prefix_target_examples` row."""
    length = col("loss_end") - col("loss_start")
    return unescape(substr("text", col("loss_start") + 1, length))


def _aggregate_turns(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each group of turns into formatted `text` and example end offsets (`stops`)."""
    window = Window.partitionBy(*keys).orderBy(*_TURN_ORDER)
    is_last_turn = lead("chars").over(window).isNull() & col("in_last_part")
    with_offsets = turns.withColumns(
        {
            "end": F.sum("chars").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_stop": col("is_reply") | is_last_turn,
        }
    )
    reply_chars = when(col("is_reply"), F.length(escape("text"))).alias("reply_chars")
    formatted = sort_array(collect_list(struct("end", _format_turn().alias("turn"))))[
        "turn"
    ]
    return with_offsets.groupBy(*keys).agg(
        array_join(formatted, "").alias("text"),
        sort_array(
            collect_list(when(col("is_stop"), struct("end", reply_chars)))
        ).alias("stops"),
    )


def _format_turn() -> Column:
    return concat(lit(OPEN), escape("role"), lit(BODY), escape("text"), lit(CLOSE))


def _format_short_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations that fit in one row, shuffling their text only once."""
    parts = _aggregate_turns(turns.withColumn("in_last_part", lit(True)), ["conv_id"])
    zero = lit(0).cast("long")
    n_examples = size("stops").cast("long")
    numbered = parts.withColumns(
        {"part": zero, "first_example": zero, "n_examples": n_examples}
    )
    return numbered.withColumns({"lanes": zero + 1, "lane": zero})


def _split_long_conversations(
    turns: DataFrame, sizes: DataFrame, part_chars: int
) -> DataFrame:
    """Split long conversations at turn boundaries. Each task processes only a slice of one."""
    sliced = SlicedGroups.by_sampling(turns, ["conversation"], _TURN_ORDER)
    with_totals = lookup(
        sliced.with_running_total("reach", "chars").rows, sizes, "conversation"
    )
    block = expr(f"(reach - 1) div {part_chars}")
    blocks = with_totals.withColumns(
        {
            "block": block,
            "in_last_part": block == expr(f"(total_chars - 1) div {part_chars}"),
        }
    )
    parts = materialize(_aggregate_turns(blocks, ["conversation", "block"]))
    window = Window.partitionBy("conversation")
    counts = parts.select(
        "conversation", "block", size("stops").alias("ending")
    ).select(
        "conversation",
        "block",
        (count("*").over(window.orderBy("block")) - 1).alias("part"),
        (F.sum("ending").over(window.orderBy("block")) - col("ending")).alias(
            "first_example"
        ),
        F.sum("ending").over(window).alias("n_examples"),
    )
    numbered = parts.join(counts, ["conversation", "block"])
    return numbered.select("conversation.conv_id", "*").drop("conversation", "block")


def _replicate_across_lanes(parts: DataFrame, lane_chars: int) -> DataFrame:
    """Replicate each part `lanes` times, salted by `lane`, to spread its examples across tasks."""
    n_tasks = get_shuffle_partitions(parts)
    remaining = col("n_examples") - col("first_example")
    n_lanes = least(
        ceil(remaining * F.length("text") / lane_chars), remaining, lit(8 * n_tasks)
    )
    lane = explode(sequence(lit(0), col("lanes") - 1))
    replicated = parts.withColumn("lanes", n_lanes).withColumn("lane", lane)
    return replicated.repartition(n_tasks, "conv_id", "part", "lane")


def prefix_target_examples(
    conversations: DataFrame,
    reply_role: str = "assistant",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Build one example per reply from all turns up to it; the loss mask selects only that reply.

    Reads `conv_id`, `turn`, `role` and `text`, and ignores other columns. Returns `conv_id`,
    `example` (zero-based), the conversation's `n_examples`, `part`, `text`, and the loss mask as
    the code point range [`loss_start`, `loss_end`). If a conversation exceeds `part_chars`, an
    example may span several rows, to be concatenated in `part` order; otherwise it is one row.

    `has_reply` flags rows that end with their example's reply. A conversation that does not end in
    a reply gets a final example with an empty loss mask, so no turn is dropped. Null roles and
    texts are treated as empty. Null turn numbers sort last, ties are broken by role and then text,
    and duplicate rows count as separate turns. Rows with a null `conv_id` form one conversation.
    Empty input produces no rows.
    """
    turns = conversations.select(
        "conv_id",
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        clean_text("role").alias("role"),
        clean_text().alias("text"),
    ).withColumns(
        {"is_reply": col("role") == reply_role, "chars": F.length(_format_turn())}
    )
    lane_chars = part_chars * _PARTS_PER_LANE
    total_chars = col("total_chars")
    sizes = turns.groupBy("conversation").agg(
        F.sum("chars").alias("total_chars"), count_if("is_reply").alias("replies")
    )
    is_long = (total_chars > part_chars) | (col("replies") > lane_chars / total_chars)
    long_convs = materialize(sizes.filter(is_long).drop("replies"))
    if long_convs.isEmpty():
        parts = _format_short_conversations(turns)
    else:
        long_parts = _split_long_conversations(
            lookup(turns, long_convs, "conversation", "left_semi"),
            long_convs,
            part_chars,
        )
        short_parts = _format_short_conversations(
            lookup(turns, long_convs, "conversation", "left_anti")
        )
        parts = short_parts.unionByName(_replicate_across_lanes(long_parts, lane_chars))

    # Emit each part for the examples that end in it, and as context for all later examples.
    start_example = col("first_example") + col("lane")
    example = explode(sequence(start_example, col("n_examples") - 1, "lanes"))
    stop = get("stops", (col("example") - col("first_example")).cast("int"))
    has_reply = stop["reply_chars"].isNotNull()
    reply_end = stop["end"] - len(CLOSE)
    return parts.withColumn("example", example).select(
        "conv_id",
        "example",
        "n_examples",
        "part",
        coalesce(left("text", stop["end"].cast("int")), "text").alias("text"),
        when(has_reply, reply_end - stop["reply_chars"])
        .otherwise(0)
        .alias("loss_start"),
        when(has_reply, reply_end).otherwise(0).alias("loss_end"),
        has_reply.alias("has_reply"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Audit formatted examples by reconstructing and hashing each conversation.

    Returns `conv_id`; `n_turns` and `turns_sha256` (over newline-terminated roles and texts) parsed
    from the last example; `loss_chars` and `loss_sha256` over all trainable text in order; and the
    total `formatted_chars` of all examples. A digest cannot be computed in parts, so unlike
    formatting, this collects a conversation's full text (but not its examples) into one row.
    """
    is_last = col("example") == col("n_examples") - 1
    parsed = examples.withColumn("turns", when(is_last, parse_turns("text")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )

    def concat_in_order(text: Column) -> Column:
        fragments = when(text != "", struct("example", "part", text.alias("text")))
        return array_join(sort_array(collect_list(fragments))["text"], "")

    reconstructed = (
        parsed.withColumns({"said": array_join(lines, ""), "masked": trainable_text()})
        .withColumns({"n_turns": array_size("turns"), "chars": F.length("text")})
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            concat_in_order(col("said")).alias("said"),
            concat_in_order(col("masked")).alias("masked"),
            F.sum("chars").alias("formatted_chars"),
        )
    )
    return reconstructed.select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
