"""Command line for the corpus jobs.

    python -m quire.plans.cli report   --input CORPUS --output OUT [--target 1000 --k 100 --window 2]
    python -m quire.plans.cli counts   --input CORPUS --output OUT [--what tokens|pairs]
    python -m quire.plans.cli stripes  --input CORPUS --output OUT
    python -m quire.plans.cli totals   --input CORPUS --output OUT
    python -m quire.plans.cli growth   --input LINES_TABLE --shards SHARDS_TABLE --output OUT
    python -m quire.plans.cli summary  --input LINES_TABLE --shards SHARDS_TABLE --output OUT
    python -m quire.plans.cli clean    --input LINES_TABLE --output OUT

``CORPUS`` is one or more folders, globs or comma-separated lists of text files of
any size, which count as one corpus, or with ``--format table`` a Parquet table of landed lines, cleaned of re-sent copies
first.  ``growth`` writes one report file per step, ``summary`` the per-step
row counts as a tab-separated table with a header, and ``clean`` the clean
corpus as a Parquet table (a rerun replaces it).  Other outputs fail if they
exist.  The process exits with status 1 when the job fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from quire.operators import counts as C
from quire.operators import growth as G
from quire.operators import report as R
from quire.session import build_session
from quire.sources import sinks
from quire.sources.corpus import clean_corpus, read_corpus


def _lines(spark: SparkSession, args) -> DataFrame:
    if args.format == "table":
        return clean_corpus(spark.read.parquet(*args.input))
    return read_corpus(spark, args.input, numbered=False)


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quire", description="Corpus statistics jobs on Spark.")
    parser.add_argument("job", choices=["report", "counts", "stripes", "totals", "growth", "summary", "clean"])
    parser.add_argument("--input", required=True, nargs="+")
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", choices=["text", "table"], default="text")
    parser.add_argument("--shards", help="shards table for the growth job")
    parser.add_argument("--target", type=int, default=1000)
    parser.add_argument("--k", type=int, default=100)
    parser.add_argument("--window", type=int, default=2)
    parser.add_argument("--numbers", choices=["strict", "sign_extra"], default="strict")
    parser.add_argument("--what", choices=["tokens", "pairs"], default="tokens")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    own = spark is None
    if own:
        spark = build_session(args.master or "local[*]", app_name=f"quire-{args.job}")
    try:
        stepped_jobs = ("growth", "summary")
        lines = _lines(spark, args) if args.job not in stepped_jobs + ("clean",) else None
        if args.job == "report":
            report = R.frequency_report(lines, target=args.target, k=args.k, window=args.window,
                                        numbers=args.numbers)
            sinks.write_report(report, args.output)
        elif args.job == "counts":
            if args.what == "tokens":
                sinks.write_counts(C.token_counts(lines, numbers=args.numbers), args.output, key="token")
            else:
                sinks.write_counts(C.adjacent_pair_counts(lines, numbers=args.numbers), args.output, key="term")
        elif args.job == "stripes":
            sinks.write_stripes(C.stripes(lines, numbers=args.numbers), args.output)
        elif args.job == "totals":
            sinks.write_totals([C.line_count(lines), C.token_totals(lines, numbers=args.numbers)], args.output)
        elif args.job in stepped_jobs:
            if not args.shards:
                parser.error(f"{args.job} needs --shards")
            shards = spark.read.parquet(args.shards)
            stepped = G.with_steps(clean_corpus(spark.read.parquet(*args.input)), shards)
            report = G.corpus_growth_report(stepped, target=args.target, k=args.k, window=args.window,
                                            numbers=args.numbers)
            if args.job == "growth":
                sinks.write_report_per_group(report, args.output, by="step")
            else:
                sinks.write_tsv(G.growth_summary(stepped, shards, report), args.output, order=["step"])
        elif args.job == "clean":
            sinks.write_table(clean_corpus(spark.read.parquet(*args.input)), args.output)
        return 0
    except Exception as exc:
        print(f"quire {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if own:
            spark.stop()


def main() -> None:
    sys.exit(run())


if __name__ == "__main__":
    main()
