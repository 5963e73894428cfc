"""Reassemble multiline CSV records whose quoted cells contain line breaks.

Whether a line starts inside quotes depends on all preceding lines. To avoid a sequential scan,
each chunk of lines is evaluated for both start states. The actual state is then resolved from one
summary row per chunk and joined back. A record may span any number of lines and chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crosstab_metrics.functions.cells import ends_inside_quotes
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.settings import CHUNK_LINES
from crosstab_metrics.sources.scratch import materialize

_LINE_COLUMNS = ["export_id", "line_no", "line"]
_CHUNK_KEY = ["export_id", "chunk"]


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge lines into one row per record. A record with an unclosed quote has a null ``line``.

    Only exports with a line that ends inside quotes are shuffled.
    """
    lines_df = lines_df.select(*_LINE_COLUMNS)
    open_quote_df = lines_df.where(ends_inside_quotes(F.col("line")))
    multiline_exports = Lookup(
        open_quote_df.select("export_id").distinct(), ["export_id"]
    )
    if multiline_exports.is_empty:
        return lines_df
    records_df = assemble_records(multiline_exports.join(lines_df, "left_semi")).select(
        *_LINE_COLUMNS
    )
    return multiline_exports.join(lines_df, "left_anti").union(
        materialize(records_df, "records")
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per record and one per blank line between records.

    ``line`` is the record text including line breaks, or null if its quote is never closed.
    ``line_no`` comes from the record's first line, ``first_line`` is that line's 1-based position
    in the export, and ``lines`` is the number of lines the record spans.
    """
    line = F.col("line")
    transitions_df = lines_df.select(
        *_LINE_COLUMNS,
        F.expr(f"line_no div {CHUNK_LINES.of(lines_df.sparkSession)}").alias("chunk"),
        ends_inside_quotes(line).alias("from_outside"),
        ends_inside_quotes(F.concat(F.lit('"'), line)).alias("from_inside"),
    ).where("export_id IS NOT NULL AND chunk IS NOT NULL")
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
    line_states_df = _propagate_quote_state(transitions_df, chunk_window)

    ends_record = ~F.expr("IF(starts_inside, from_inside, from_outside)")
    indexed_df = line_states_df.join(
        _compute_chunk_start_states(line_states_df).hint("merge"), _CHUNK_KEY
    ).withColumns(
        {
            "record": F.col("earlier_records")
            + _exclusive_running_sum(ends_record.cast("long"), chunk_window),
            "place": F.col("earlier_lines") + F.row_number().over(chunk_window),
        }
    )
    # A record with an unclosed quote can span most of a file, so count its lines without collecting them.
    complete_record_line = F.when(
        F.col("record") < F.col("records"), F.struct("line_no", "line")
    )
    sorted_lines = F.sort_array(F.collect_list(complete_record_line))["line"]
    records_df = indexed_df.groupBy("export_id", "record").agg(
        F.min("line_no").alias("line_no"),
        F.when(F.size(sorted_lines) > 0, F.array_join(sorted_lines, "\n")).alias(
            "line"
        ),
        F.min("place").alias("first_line"),
        F.count("*").alias("lines"),
    )
    return records_df.drop("record")


def _compute_chunk_start_states(line_states_df: DataFrame) -> DataFrame:
    """Return each chunk's start state, line and record offsets, and its export's complete record count."""
    chunks_df = line_states_df.groupBy(*_CHUNK_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("from_outside")).alias("ends_from_outside"),
        F.count_if(~F.col("from_inside")).alias("ends_from_inside"),
        *(
            F.max_by(state, "line_no").alias(state)
            for state in ("from_outside", "from_inside")
        ),
    )
    export_window = Window.partitionBy("export_id")
    ordered_window = export_window.orderBy("chunk")
    starts_inside = F.lag("from_outside", 1, False).over(ordered_window)
    record_count = F.expr("IF(starts_inside, ends_from_inside, ends_from_outside)")
    chunk_states_df = _propagate_quote_state(chunks_df, ordered_window).withColumn(
        "starts_inside", starts_inside
    )
    return chunk_states_df.select(
        *_CHUNK_KEY,
        "starts_inside",
        _exclusive_running_sum(F.col("lines"), ordered_window).alias("earlier_lines"),
        _exclusive_running_sum(record_count, ordered_window).alias("earlier_records"),
        F.sum(record_count).over(export_window).alias("records"),
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each row's quote state transition with all preceding transitions in ``window``.

    ``from_outside`` and ``from_inside`` indicate whether a row ends inside quotes for each start
    state. A transition therefore preserves, toggles or sets the state. The cumulative state is
    the last value set, inverted once for every subsequent toggle.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flipped = F.col("flipped")
    parity_df = transitions_df.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    )
    last_set = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(running_window)
    start_states = {"from_outside": F.lit(False), "from_inside": F.lit(True)}
    end_states = {
        name: F.coalesce(last_set, start) != flipped
        for name, start in start_states.items()
    }
    return parity_df.withColumns(end_states).drop("flipped")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
