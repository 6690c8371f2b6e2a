"""Command line: run one starcast job over a dataset folder.

    python -m starcast item-cf   --data DIR --out DIR
    python -m starcast train     --data DIR --model DIR
    python -m starcast score     --data DIR --model DIR --out DIR
    python -m starcast report    --data DIR --predictions DIR [--out DIR]
    python -m starcast ingest    --data DIR --store DIR

The session comes from the usual Spark settings (spark-submit, or
--master for a local run).  On a cluster, set spark.checkpoint.dir to a shared
folder.
"""

from __future__ import annotations

import argparse

from starcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starcast")
    parser.add_argument("job", choices=["item-cf", "train", "score", "report", "ingest"])
    parser.add_argument("--data", required=True, help="folder of the rating tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--model", help="model folder")
    parser.add_argument("--predictions", help="prediction folder to evaluate")
    parser.add_argument("--store", help="ratings store folder")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    from starcast.plans import ingest, jobs

    spark = build_session(args.master)
    if args.job == "item-cf":
        jobs.item_cf_job(spark, args.data, args.out)
    elif args.job == "train":
        jobs.model_training_job(spark, args.data, args.model).show()
    elif args.job == "score":
        jobs.blended_scoring_job(spark, args.data, args.model, args.out)
    elif args.job == "report":
        jobs.evaluation_report_job(spark, args.data, args.predictions, args.out).show()
    elif args.job == "ingest":
        ingest.rating_upload_ingest(spark, args.data, args.store)
    spark.stop()


if __name__ == "__main__":
    main()
