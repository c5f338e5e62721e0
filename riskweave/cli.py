"""Command-line entry points for the three programs.

    python -m riskweave train  --history PATH [--csv] --model DIR --sample DIR
    python -m riskweave score  (--model DIR | --model-tables DIR) --bootstrap HOST:PORT --input-topic T
                               --output-topic T --checkpoint DIR [--quarantine DIR]
                               [--starting-offsets latest|earliest]
                               [--source-option NAME=VALUE] [--sink-option NAME=VALUE]
    python -m riskweave replay --lines PATH --output DIR [--bootstrap HOST:PORT --topic T] [--sink-option NAME=VALUE]

Each gets (or creates) the Spark session from the environment, so cluster
settings come from spark-submit; every path and broker is an argument.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskweave.schemas import LABELLED_SCHEMA


def _option(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskweave")
    sub = parser.add_subparsers(dest="command", required=True)

    train = sub.add_parser("train", help="fit, evaluate and save the fraud model")
    train.add_argument("--history", required=True, help="labelled history (Parquet, or CSV with --csv)")
    train.add_argument("--csv", action="store_true", help="the history is CSV with a header row")
    train.add_argument("--model", required=True, help="folder to save the fitted model to (overwritten)")
    train.add_argument("--sample", required=True, help="folder for the fraud sample as JSON lines")

    score = sub.add_parser("score", help="score the input topic into the output topic until stopped")
    which = score.add_mutually_exclusive_group(required=True)
    which.add_argument("--model", help="folder of a model saved by the train command")
    which.add_argument("--model-tables", help="folder holding model_params and forest_nodes tables")
    score.add_argument("--bootstrap", required=True)
    score.add_argument("--input-topic", required=True)
    score.add_argument("--output-topic", required=True)
    score.add_argument("--checkpoint", required=True)
    score.add_argument("--quarantine", default=None, help="folder for unscorable messages")
    score.add_argument("--starting-offsets", default="latest", choices=["latest", "earliest"])
    score.add_argument("--source-option", action="append", default=[], type=_option, help="NAME=VALUE for the input connector")
    score.add_argument("--sink-option", action="append", default=[], type=_option, help="NAME=VALUE for the output connector")

    replay = sub.add_parser("replay", help="publish exported JSON lines as messages")
    replay.add_argument("--lines", required=True, help="JSON-lines files")
    replay.add_argument("--output", required=True, help="message folder to write")
    replay.add_argument("--bootstrap", help="also publish to a topic of this broker")
    replay.add_argument("--topic")
    replay.add_argument("--sink-option", action="append", default=[], type=_option)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.getOrCreate()
    if args.command == "train":
        from riskweave.plans.training import run_training_job, train_from_csv

        if args.csv:
            metrics = train_from_csv(spark, args.history, args.model, args.sample)
        else:
            history = spark.read.schema(LABELLED_SCHEMA).parquet(args.history)
            metrics = run_training_job(spark, history, args.model, args.sample)
        print(json.dumps(metrics.first().asDict()))
        return 0
    if args.command == "score":
        from riskweave.operators import model as forest_model
        from riskweave.streaming.jobs import start_kafka_scoring

        if args.model:
            model = forest_model.load(args.model)
        else:
            from riskweave.plans.scoring import stored_model

            model = stored_model(spark, args.model_tables)
        queries = start_kafka_scoring(
            spark,
            model,
            args.bootstrap,
            args.input_topic,
            args.output_topic,
            args.checkpoint,
            quarantine_path=args.quarantine,
            starting_offsets=args.starting_offsets,
            source_options=dict(args.source_option),
            sink_options=dict(args.sink_option),
        )
        spark.streams.awaitAnyTermination()
        return 0 if all(q.exception() is None for q in queries) else 1
    from riskweave.plans.replay import replay_to_folder
    from riskweave.sources.jsonl import read_json_lines

    result = replay_to_folder(read_json_lines(spark, args.lines), args.output, keep=("file_name",))
    if args.bootstrap:
        from riskweave.sources.topics import publish_to_kafka

        publish_to_kafka(result.published.select("value"), args.bootstrap, args.topic, **dict(args.sink_option))
    print(json.dumps({"published": result.published.count(), "skipped": result.skipped}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
