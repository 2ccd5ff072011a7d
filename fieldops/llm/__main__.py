"""Run one corpus job over an input folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fieldops.llm.chat import format_conversations
from fieldops.llm.exact_dedup import exact_dedup
from fieldops.llm.jaccard import ngram_jaccard_join
from fieldops.llm.mixing import source_mixing
from fieldops.llm.neighbours import nearest_neighbours
from fieldops.llm.packing import best_fit_packing, packed_sequences
from fieldops.llm.quality import quality_scores
from fieldops.llm.secret_scan import secret_scan
from fieldops.llm.token_counts import token_counts
from fieldops.llm.toxicity import toxicity_scores
from fieldops.session import build_session

_JOBS = (
    quality_scores,
    toxicity_scores,
    secret_scan,
    exact_dedup,
    ngram_jaccard_join,
    nearest_neighbours,
    source_mixing,
    token_counts,
    best_fit_packing,
    packed_sequences,
    format_conversations,
)
JOBS = {job.__name__: job for job in _JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldops.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    JOBS[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
