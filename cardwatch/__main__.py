"""Command line for the jobs.

    spark-submit -m cardwatch load  --customers C --history H --warehouse W [--as-of 2025-01-01]
    spark-submit -m cardwatch train --warehouse W --runs R
    spark-submit -m cardwatch score --topic T --warehouse W --runs R --checkpoint K [--customers C]
                                    [--trigger-seconds 10] [--skip-backlog]
    spark-submit -m cardwatch settle  --labels L --warehouse W
    spark-submit -m cardwatch compact --warehouse W

Without --customers, payments are scored against the customers that loads have stored in the warehouse.
With --topic-format kafka, --topic is the name to subscribe to, and --option kafka.bootstrap.servers=HOST:PORT
names the broker; the Kafka connector must be on the classpath. (Or ``python -m cardwatch ...`` for a local session).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from cardwatch.operators.upkeep import arrived_labels
from cardwatch.plans.etl import etl_job
from cardwatch.plans.training import training_job
from cardwatch.plans.upkeep import compact_payments, settle_predictions
from cardwatch.session import configure
from cardwatch.sources.store import read_store_table
from cardwatch.sources.tables import read_history
from cardwatch.streaming.scoring import scoring_job


def topic_options(args: argparse.Namespace) -> dict[str, str]:
    """The options of the topic's source; a Kafka source subscribes to the topic by its name."""
    options = dict(o.split("=", 1) for o in args.option)
    return {"subscribe": args.topic, **options} if args.topic_format == "kafka" else options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardwatch")
    sub = parser.add_subparsers(dest="job", required=True)
    load = sub.add_parser("load", help="customer file and history into the keyed stores")
    load.add_argument("--customers", required=True)
    load.add_argument("--history", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--as-of", default=None)
    load.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    train = sub.add_parser("train", help="train, evaluate and record a run")
    train.add_argument("--warehouse", required=True)
    train.add_argument("--runs", required=True)
    score = sub.add_parser("score", help="score the topic with the newest run")
    score.add_argument("--topic", required=True)
    score.add_argument("--topic-format", default="parquet", choices=["parquet", "kafka"])
    score.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="an option of the topic's source")
    score.add_argument("--customers", default=None)
    score.add_argument("--warehouse", required=True)
    score.add_argument("--runs", required=True)
    score.add_argument("--checkpoint", required=True)
    score.add_argument("--as-of", default=None)
    score.add_argument("--trigger-seconds", type=int, default=0,
                       help="micro-batch interval; 0 processes what is available and stops")
    score.add_argument("--skip-backlog", action="store_true")
    settle = sub.add_parser("settle", help="replace stored predictions by the labels that have arrived")
    settle.add_argument("--labels", required=True, help="a labelled payment export")
    settle.add_argument("--warehouse", required=True)
    settle.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    compact = sub.add_parser("compact", help="rewrite the stores without superseded rows")
    compact.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"cardwatch-{args.job}").getOrCreate())
    if args.job == "load":
        write_id = etl_job(spark, args.customers, args.history, args.warehouse, as_of=args.as_of, fmt=args.format)
        print(json.dumps({"write_id": write_id}))
    elif args.job == "train":
        run = training_job(spark, read_store_table(spark, args.warehouse, "fraud"),
                           read_store_table(spark, args.warehouse, "non_fraud"), run_root=args.runs)
        print(json.dumps({k: v for k, v in run.items() if k != "started_at" and k != "ended_at"}, default=str))
    elif args.job == "settle":
        labels = arrived_labels(read_history(spark, args.labels, args.format, with_order=True))
        print(json.dumps({"changed": settle_predictions(spark, labels, args.warehouse)}))
    elif args.job == "compact":
        compact_payments(spark, args.warehouse)
    else:
        trigger = {"processingTime": f"{args.trigger_seconds} seconds"} if args.trigger_seconds else None
        write_id = scoring_job(spark, args.topic, args.customers, args.runs, args.warehouse, args.checkpoint,
                               as_of=args.as_of, skip_backlog=args.skip_backlog, trigger=trigger,
                               topic_format=args.topic_format, topic_options=topic_options(args))
        print(json.dumps({"write_id": write_id}))


if __name__ == "__main__":
    main()
