"""Load audits: control totals and the impact of rules that the loader applies silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.functions.dates import try_make_midnight, extract_slash_date_parts
from crosstab_metrics.plans.exports.facts import build_facts, parse_validated_amount
from crosstab_metrics.plans.exports.records import HEADER_LINE_COLUMNS, Exports
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules


def compute_control_totals(checked_exports: Exports) -> DataFrame:
    """Compute control totals per accepted export to verify that unpivoting lost no data.

    ``series`` and ``date_records`` come from the export's dimensions, while ``facts`` and
    ``missing_cells`` are counted from its cells. They should satisfy
    ``series * date_records == facts + missing_cells``.
    """
    layout = checked_exports.layout
    body = checked_exports.where("accepted").body()
    cells = body.withColumn("date", layout.parse_date(F.col("date_cell"))).select(
        "export_id", "width", "records", "date", F.posexplode("amount_cells")
    )
    series_stats = (
        cells.withColumn("value", parse_validated_amount(F.col("col"), layout))
        .withColumn("date", F.when(F.col("value").isNotNull(), F.col("date")))
        .groupBy("export_id", "width", "records", "pos")
        .agg(
            F.count("value").alias("facts"),
            F.count_if(F.col("value").isNull()).alias("missing_cells"),
            F.sum("value").alias("billings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return series_stats.groupBy(
        "export_id",
        layout.series_count(F.col("width")).cast("long").alias("series"),
        (F.col("records") - layout.first_body_record).alias("date_records"),
    ).agg(
        F.sum("facts").alias("facts"),
        F.sum("missing_cells").alias("missing_cells"),
        F.count_if(F.col("facts") == 0).alias("empty_series"),
        F.coalesce(F.sum("billings"), F.lit(0.0)).alias("billings"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def missing_token_census(exports: Exports) -> DataFrame:
    """Count the nulled cells and affected exports per missing-value token and cell type."""

    def explode_tokens(df: DataFrame, cells_by_type: dict[str, Column]) -> DataFrame:
        token_structs = (
            F.struct(F.lit(cell_type).alias("place"), cells.alias("tokens"))
            for cell_type, cells in cells_by_type.items()
        )
        nested_tokens = df.select("export_id", F.array(*token_structs).alias("places"))
        return nested_tokens.select("export_id", F.inline_outer("places")).select(
            "export_id", "place", F.explode_outer("tokens").alias("token")
        )

    header_cells = {
        cell_type: exports.by_series(line)
        for cell_type, line in HEADER_LINE_COLUMNS.items()
    }
    body_cells = {"date": F.array("date_cell"), "amount": F.col("amount_cells")}
    cells = explode_tokens(exports.headers(), header_cells).union(
        explode_tokens(exports.body(), body_cells)
    )
    missing_cells = cells.where(exports.layout.is_missing(F.col("token")))
    counts_per_export = missing_cells.groupBy("place", "token", "export_id").count()
    return counts_per_export.groupBy("place", "token").agg(
        F.sum("count").alias("cells"), F.count("*").alias("exports")
    )


def wrap_fill_impact(
    checked_exports: Exports, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute period totals with and without the facts whose Type was filled by wraparound."""
    period_facts = build_facts(checked_exports, "type_col_no").where(
        rules.counts_for_period()
    )
    is_wrapped = F.col("type_col_no").isNull()
    return period_facts.groupBy("period").agg(
        F.sum("value").alias("billings"),
        F.count_if(is_wrapped).alias("wrapped_facts"),
        F.sum(F.when(~is_wrapped, F.col("value"))).alias("billings_without_wrap"),
    )


def misread_dates(checked_exports: Exports) -> DataFrame:
    """Find dates that are parsed as month-first in exports that use a day-first format.

    An export is considered day-first if some date ``a/b/yyyy`` has ``a > 12`` and none has
    ``b > 12``.
    """
    first_part, second_part, year = (F.col("numbers")[i] for i in range(3))

    def with_date_parts(exports: Exports) -> DataFrame:
        slash_date_records = exports.body().where(F.col("date_cell").contains("/"))
        return slash_date_records.withColumn(
            "numbers", extract_slash_date_parts(F.col("date_cell"))
        )

    accepted_exports = checked_exports.where("accepted")
    is_day_first = (F.max(first_part) > 12) & (F.max(second_part) <= 12)
    date_formats = (
        with_date_parts(accepted_exports)
        .groupBy("export_id")
        .agg(is_day_first.alias("day_first"))
    )
    day_first_exports = accepted_exports.join(date_formats.where("day_first"))
    amounts = F.filter(
        "amount_cells", lambda cell: ~checked_exports.layout.is_missing(cell)
    )
    return (
        with_date_parts(day_first_exports)
        .where((first_part <= 12) & (first_part != second_part))
        .select(
            "export_id",
            "record_no",
            try_make_midnight(year, first_part, second_part).alias("read_date"),
            try_make_midnight(year, second_part, first_part).alias("meant_date"),
            F.size(amounts).cast("long").alias("facts"),
        )
    )
