"""Run the standard analyses and publish their CSV reports.

Each tabular result is written to `analysis_<number>`, and all scalar results are written to
`single_value_answers`. `outputs` is either an output folder or a manifest with a path per report.
"""

from collections.abc import Iterable, Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)

from roadledger.operators.aggregates import union_by_name
from roadledger.plans.standard.registry import (
    ANALYSES,
    Analysis,
    Request,
    get_required_columns,
    resolve_analyses,
)
from roadledger.plans.standard.tallies import with_preaggregates
from roadledger.schemas import BIGINT, INT, RECORD_SCHEMAS, TEXT, struct
from roadledger.session import map_concurrently, run_concurrently
from roadledger.sources import storage
from roadledger.sources.catalog import Manifest, load_catalog
from roadledger.sources.csv_files import read_csv_file, write_csv_file
from roadledger.sources.deliveries import accepted_rows, validate_lines, rejected_lines
from roadledger.sources.tables import (
    TableSource,
    empty_table,
    read_table,
    replace_table,
)

Outputs = str | PathLike | Mapping[str, str]

SUMMARY = "single_value_answers"
SUMMARY_HEADER = ["Analysis No.", "description", "value"]
_SUMMARY_SCHEMA = struct(analysis_no=INT, description=TEXT, value=BIGINT)
_REPORT_ROWS_SCHEMA = struct(
    analysis_no=INT, row_no=INT, label=TEXT, ethnicity=TEXT, value=BIGINT
)


def _get_report_path(outputs: Outputs, report: str) -> str | None:
    if not isinstance(outputs, Mapping):
        return f"{outputs}/{report}.csv"
    # A manifest may use `analysis_result_3` as an alias for `analysis_3`.
    return outputs.get(report) or outputs.get(
        report.replace("analysis_", "analysis_result_")
    )


def _resolve_output_paths(
    outputs: Outputs, analyses: Iterable[Analysis]
) -> dict[str, str]:
    reports = [SUMMARY, *(analysis.report for analysis in analyses if analysis.labels)]
    missing = [report for report in reports if not _get_report_path(outputs, report)]
    if missing:
        raise ValueError(f"the output manifest has no entry for {', '.join(missing)}")
    return {report: str(_get_report_path(outputs, report)) for report in reports}


def _write_summary(
    spark: SparkSession,
    source: TableSource,
    scalar_analyses: Sequence[Analysis],
    folder: str,
) -> str:
    result_dfs = [
        analysis.run(spark, source).select(
            lit(analysis.number).alias("analysis_no"),
            lit(analysis.description).alias("description"),
            "value",
        )
        for analysis in scalar_analyses
    ]
    requested_numbers = lit([analysis.number for analysis in scalar_analyses]).cast(
        "array<int>"
    )
    order = [array_position(requested_numbers, col("analysis_no"))]
    summary_df = union_by_name(empty_table(spark, _SUMMARY_SCHEMA), *result_dfs)
    return write_csv_file(summary_df, folder, order, SUMMARY_HEADER)


def write_reports(
    spark: SparkSession, source: TableSource, outputs: Outputs, request: Request = "all"
) -> dict[str, str]:
    """Publish the requested reports from typed tables, and return their paths by name.

    Only the requested analyses run, concurrently and with one action per report. Nothing is
    published until all have succeeded; then each file is replaced atomically. Reports that were not
    requested are left unchanged. The summary is always written, even if it contains only a header.
    """
    analyses = resolve_analyses(request)
    output_paths = _resolve_output_paths(outputs, analyses)
    tabular_analyses = {
        analysis.report: analysis for analysis in analyses if analysis.labels
    }
    scalar_analyses = [analysis for analysis in analyses if not analysis.labels]

    with storage.scratch_folder(spark, "reports") as staging_folder:

        def stage_report(report: str) -> str:
            folder = f"{staging_folder}/{report}"
            if report == SUMMARY:
                return _write_summary(spark, source, scalar_analyses, folder)
            analysis = tabular_analyses[report]
            result_df = analysis.run(spark, source)
            return write_csv_file(result_df, folder, analysis.order, analysis.header)

        for report, staged_path in map_concurrently(
            spark, stage_report, output_paths
        ).items():
            storage.publish_file(spark, staged_path, output_paths[report])
    return output_paths


def _stage_and_write_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    outputs: Outputs,
    analyses: Sequence[Analysis],
) -> dict[str, str]:
    """Stage the required columns as Parquet, then write the reports.

    Staging avoids repeated CSV parsing, which costs far more than the analyses themselves.
    """
    columns = get_required_columns(analyses)
    with storage.scratch_folder(spark, "parsed") as staging_folder:

        def stage_table(name: str) -> DataFrame:
            return replace_table(
                tables[name].select(sorted(columns[name])), f"{staging_folder}/{name}"
            )

        staged_tables = map_concurrently(spark, stage_table, columns)
        if len(analyses) == len(ANALYSES):
            staged_tables = with_preaggregates(spark, staged_tables)
        return write_reports(
            spark, staged_tables, outputs, [analysis.number for analysis in analyses]
        )


def run_reports(
    spark: SparkSession, inputs: Manifest, outputs: Outputs, request: Request = "all"
) -> dict[str, str]:
    """Run the job end to end: read the CSV inputs in a manifest and publish the CSV reports.

    The request and both manifests are validated before any data is read. A full run requires all
    six inputs, so an incomplete delivery is detected. A partial run opens only the inputs it needs.
    """
    analyses = resolve_analyses(request)
    output_paths = _resolve_output_paths(outputs, analyses)
    columns = get_required_columns(analyses)
    if len(analyses) == len(ANALYSES):
        columns = {
            name: schema.names for name, schema in RECORD_SCHEMAS.items()
        } | columns
    tables = load_catalog(spark, inputs, columns)
    return _stage_and_write_reports(spark, tables, output_paths, analyses)


def _read_report(
    spark: SparkSession, path: str, header: Sequence[str], *names: str
) -> DataFrame:
    df = read_csv_file(spark, path, header).toDF(*names)
    return df.withColumns(
        {"value": col("value").cast("long"), "line": monotonically_increasing_id()}
    )


def read_summary(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Read the published summary, adding each row's position in the file as `row_no`."""
    df = _read_report(
        spark,
        _get_report_path(outputs, SUMMARY),
        SUMMARY_HEADER,
        *_SUMMARY_SCHEMA.names,
    )
    return df.select(
        (col("line") + 1).cast("int").alias("row_no"),
        col("analysis_no").cast("int"),
        "description",
        "value",
    )


def read_reports(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Read all published reports into one DataFrame, with `row_no` numbered per analysis."""

    def is_published(report: str) -> bool:
        path = _get_report_path(outputs, report)
        return bool(path) and storage.exists(spark, str(path))

    report_dfs = [
        empty_table(spark, _REPORT_ROWS_SCHEMA).withColumnRenamed("row_no", "line")
    ]
    if is_published(SUMMARY):
        report_dfs.append(read_summary(spark, outputs).select("analysis_no", "value"))
    for analysis in ANALYSES:
        if analysis.labels and is_published(analysis.report):
            path = str(_get_report_path(outputs, analysis.report))
            df = _read_report(
                spark, path, analysis.header, *analysis.label_columns, "value"
            )
            report_dfs.append(df.withColumn("analysis_no", lit(analysis.number)))
    row_no = row_number().over(Window.partitionBy("analysis_no").orderBy("line"))
    return (
        union_by_name(*report_dfs)
        .withColumn("row_no", row_no)
        .select(_REPORT_ROWS_SCHEMA.names)
    )


def scalar_summary(
    spark: SparkSession,
    source: TableSource,
    request: Request = (9, 1, 4, 2),
    outputs: Outputs | None = None,
) -> DataFrame:
    """Publish only the scalar results, in request order, and return the written summary."""
    outputs = outputs or storage.create_session_folder(spark, "summary")
    numbers = [
        analysis.number for analysis in resolve_analyses(request) if not analysis.labels
    ]
    write_reports(spark, source, outputs, numbers)
    return read_summary(spark, outputs)


def reports_from_deliveries(
    spark: SparkSession,
    source: TableSource,
    folder: str | None = None,
    request: Request = "all",
) -> DataFrame:
    """Run the job end to end on raw CSV lines and return the published reports.

    The reports and `quarantine.parquet` are written to `folder`, which defaults to a
    session-scoped temporary folder.
    """
    analyses = resolve_analyses(request)
    folder = folder or storage.create_session_folder(spark, "reports")
    validated_lines = validate_lines(read_table(spark, source, "csv_lines"))
    tables = {
        name: accepted_rows(validated_lines, name)
        for name in get_required_columns(analyses)
    }
    run_concurrently(
        spark,
        lambda: replace_table(
            rejected_lines(validated_lines), f"{folder}/quarantine.parquet"
        ),
        lambda: _stage_and_write_reports(spark, tables, folder, analyses),
    )
    return read_reports(spark, folder)
