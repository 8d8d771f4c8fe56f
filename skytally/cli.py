"""Command-line interface with one subcommand per job. Reports are printed as JSON."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from skytally.models.classifier import Classifier
from skytally.models.clustering import Clustering
from skytally.operators.cleaning import (
    DEFAULT_CLUSTERS,
    RAW_COLUMNS,
    build_column_report,
)
from skytally.operators.csv_lines import NULL_MARKERS
from skytally.operators.training import MAX_FIT_ROWS, TOLERANCES, NetworkSpec
from skytally.plans.analysis import analyse
from skytally.plans.applying import label_csv, predict_csv
from skytally.plans.classification import classify_csv, prepare_examples
from skytally.plans.cleaning import clean_in_place, clean_to_folder
from skytally.plans.clustering import (
    FINE_KS,
    cluster_csv,
    cluster_in_place,
    export_clusters,
)
from skytally.plans.delivered_files import label_in_place
from skytally.plans.deliveries import merge_gaps, upsert_reports
from skytally.plans.refreshing import refresh_clustered
from skytally.queries import all_queries
from skytally.session import get_session
from skytally.sources.csv_files import UnusableCsvError, read_reports
from skytally.sources.locations import Location
from skytally.sources.stored_table import ReusedNameError, StoredTable
from skytally.sources.tables import SCHEMAS, stream_files
from skytally.streaming.clusters import (
    DailyCounts,
    DecayedKMeans,
    MonthlyCost,
    ObservationLabeler,
)
from skytally.streaming.ingest import CsvIngest
from skytally.streaming.job import RunningTotalsJob, create_aggregation_session
from skytally.streaming.scoring import RowScorer
from skytally.streaming.timeline import EventGaps, StateBursts

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], dict | list | None]

# Maps each streaming job name to (job class, source table, optional model loader).
_STREAMING_JOBS = {
    "ingest": (CsvIngest, "observation_lines", None),
    "gaps": (EventGaps, "typed_observations", None),
    "bursts": (StateBursts, "typed_observations", None),
    "label": (ObservationLabeler, "typed_observations", Clustering.load),
    "daily-counts": (DailyCounts, "typed_observations", Clustering.load),
    "cost": (MonthlyCost, "typed_observations", Clustering.load),
    "kmeans": (DecayedKMeans, "typed_observations", Clustering.load),
    "score": (
        RowScorer,
        "feature_rows",
        lambda spark, path: Classifier.load(spark, path).network,
    ),
}


def k_range(text: str) -> range:
    """Parse a single cluster count such as ``10`` or an inclusive range such as ``70-100``."""
    first, _, last = text.partition("-")
    k_values = range(int(first), int(last or first) + 1)
    if not k_values or k_values[0] < 1:
        raise ValueError(text)
    return k_values


_ARGUMENTS = {
    "input": {"help": "CSV file or folder, with a header"},
    "output": {"help": "folder for the results"},
    "model": {"help": "folder of a saved model"},
    "delivery": {"help": "Parquet file or folder"},
    "table": {"help": "folder of the stored table"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "inbox": {"help": "folder into which Parquet files are delivered"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "a name that the queries command lists",
    },
    "tables": {"help": "folder of Parquet tables"},
    "--k": {
        "type": k_range,
        "help": "number of clusters, or a range such as 70-100 to search",
    },
    "--seed": {"type": int, "default": 0},
    "--hidden-units": {
        "type": int,
        "help": "default: halfway between the inputs and the clusters",
    },
    "--tolerance": {
        "type": float,
        "default": TOLERANCES["loose"],
        "help": "1e-6 trains in full (default: 0.1)",
    },
    "--max-fit-rows": {
        "type": int,
        "default": MAX_FIT_ROWS,
        "help": "fit on a sample of this size at most",
    },
    "--missing": {
        "nargs": "*",
        "default": NULL_MARKERS,
        "help": "words for a missing value (default: NA NaN null)",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one plain file, by one task, instead of a folder",
    },
    "--model": {"help": "folder of a saved model, for the jobs that apply one"},
    "--every": {
        "help": "keep running at an interval such as '5 minutes' (default: stop when caught up)"
    },
}
_NETWORK_OPTIONS = ("--hidden-units", "--tolerance", "--seed")


def _build_network_spec(args: Arguments) -> NetworkSpec:
    return NetworkSpec(args.hidden_units, args.tolerance, seed=args.seed)


def _validate(spark: SparkSession, args: Arguments) -> list:
    """Count the missing, unparseable and zero values in each column of a raw CSV."""
    return [
        row.asDict()
        for row in sorted(
            build_column_report(read_reports(spark, args.input, RAW_COLUMNS)).collect()
        )
    ]


def _clean(spark: SparkSession, args: Arguments) -> dict:
    """Split a raw CSV into a clean table sorted by time and a quarantine table."""
    return clean_to_folder(spark, args.input, args.output)


def _clean_in_place(spark: SparkSession, args: Arguments) -> dict:
    """Apply lenient cleaning to a raw CSV, overwriting it in place."""
    return clean_in_place(spark, args.input, args.single_file)


def _cluster(spark: SparkSession, args: Arguments) -> dict:
    """Clean a raw CSV, add time gaps and cluster its positions (default: 10 clusters)."""
    return cluster_csv(
        spark, args.input, args.output, args.k or [DEFAULT_CLUSTERS], args.seed
    )


def _cluster_in_place(spark: SparkSession, args: Arguments) -> dict:
    """Search for the number of clusters (default: 70-100) and add each row's cluster to a CSV."""
    return cluster_in_place(
        spark, args.input, args.k or FINE_KS, args.seed, args.missing, args.single_file
    ).report()


def _export_clusters(spark: SparkSession, args: Arguments) -> None:
    """Write the positions of a labelled CSV to one folder per cluster."""
    export_clusters(spark, Clustering.load(spark, args.model), args.input, args.output)


def _features(spark: SparkSession, args: Arguments) -> dict:
    """Encode a labelled CSV as feature vectors and save the encoder."""
    return {
        "examples": prepare_examples(
            spark, args.input, args.output, Clustering.load(spark, args.model).k
        ).count()
    }


def _classify(spark: SparkSession, args: Arguments) -> dict:
    """Train and evaluate a neural network that predicts the cluster of each row in a labelled CSV."""
    return classify_csv(
        spark,
        args.model,
        args.input,
        args.output,
        _build_network_spec(args),
        args.max_fit_rows,
    ).report


def _analyse(spark: SparkSession, args: Arguments) -> list:
    """Run cluster and classify as a single resumable job."""
    summary = analyse(
        spark,
        args.input,
        args.output,
        args.k or [DEFAULT_CLUSTERS],
        _build_network_spec(args),
    )
    return [row.asDict() for row in sorted(summary.collect())]


def _label(spark: SparkSession, args: Arguments) -> None:
    """Label a raw CSV with a saved clustering model."""
    label_csv(spark, args.model, args.input, args.output)


def _label_in_place(spark: SparkSession, args: Arguments) -> dict:
    """Add a cluster label from a saved model to every line of every CSV file in a folder."""
    return label_in_place(
        spark, args.input, Clustering.load(spark, args.model), args.missing
    )


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Predict the clusters of a raw CSV with a saved classifier."""
    predict_csv(spark, args.model, args.input, args.output)


def _upsert(spark: SparkSession, args: Arguments) -> dict:
    """Upsert a batch of raw reports into a table, keeping the latest version of each report."""
    batch = spark.read.schema(SCHEMAS["raw_observations"]).parquet(args.delivery)
    return {"reports": upsert_reports(batch, args.table).count()}


def _merge_gaps(spark: SparkSession, args: Arguments) -> dict:
    """Merge a batch of typed observations into a gap table, unless its rows were already merged."""
    batch = spark.read.schema(SCHEMAS["typed_observations"]).parquet(args.delivery)
    changes = merge_gaps(batch, Location(spark, args.delivery).path, args.table)
    return dict(changes.groupBy("change").count().collect())


def _refresh(spark: SparkSession, args: Arguments) -> dict:
    """Merge a batch of raw reports into a table of clean reports with their time gaps and cluster labels."""
    batch = spark.read.schema(SCHEMAS["raw_observations"]).parquet(args.delivery)
    return {
        "reports": refresh_clustered(
            batch, Clustering.load(spark, args.model), args.table
        ).count()
    }


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Compact a stored table and list its unused folders. The table must have no active writers."""
    table = StoredTable(spark, args.table)
    table.compact()
    return {"unused_folders": table.unused_folders()}


def _stream(spark: SparkSession, args: Arguments) -> dict:
    """Run a streaming job over the files that arrive in a folder."""
    job_class, table, load_model = _STREAMING_JOBS[args.job]
    if load_model and not args.model:
        raise SystemExit(f"skytally: the {args.job} stream needs --model")
    job = (
        job_class(spark, args.output, load_model(spark, args.model))
        if load_model
        else job_class(spark, args.output)
    )
    session = (
        create_aggregation_session(spark)
        if isinstance(job, RunningTotalsJob)
        else spark
    )
    job.start(stream_files(session, args.inbox, table), args.every).awaitTermination()
    return {"result_rows": job.result().count()}


def _list_queries(_spark: SparkSession, _args: Arguments) -> dict:
    """List the built-in queries."""
    return {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query and write its result as Parquet."""
    Location(spark, args.output).require_absent()
    all_queries()[args.name](spark, args.tables).write.parquet(args.output)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "validate": (_validate, ["input"]),
    "clean": (_clean, ["input", "output"]),
    "clean-in-place": (_clean_in_place, ["input", "--single-file"]),
    "cluster": (_cluster, ["input", "output", "--k", "--seed"]),
    "cluster-in-place": (
        _cluster_in_place,
        ["input", "--k", "--seed", "--missing", "--single-file"],
    ),
    "export-clusters": (_export_clusters, ["model", "input", "output"]),
    "features": (_features, ["model", "input", "output"]),
    "classify": (
        _classify,
        ["model", "input", "output", *_NETWORK_OPTIONS, "--max-fit-rows"],
    ),
    "analyse": (_analyse, ["input", "output", "--k", *_NETWORK_OPTIONS]),
    "label": (_label, ["model", "input", "output"]),
    "label-in-place": (_label_in_place, ["model", "input", "--missing"]),
    "predict": (_predict, ["model", "input", "output"]),
    "upsert": (_upsert, ["delivery", "table"]),
    "merge-gaps": (_merge_gaps, ["delivery", "table"]),
    "refresh": (_refresh, ["model", "delivery", "table"]),
    "compact": (_compact, ["table"]),
    "stream": (_stream, ["job", "inbox", "output", "--model", "--every"]),
    "queries": (_list_queries, []),
    "query": (_run_query, ["name", "tables", "output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally",
        description="Clean, cluster and classify observations on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On an invalid path or unusable file, exit with a message instead of a stack trace."""
    args = _build_parser().parse_args(argv)
    try:
        report = args.command(get_session(), args)
    except (
        FileExistsError,
        FileNotFoundError,
        ReusedNameError,
        UnusableCsvError,
    ) as error:
        raise SystemExit(f"skytally: {error}") from error
    if report is not None:
        print(json.dumps(report, indent=2, ensure_ascii=False))
