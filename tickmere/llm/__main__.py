"""Run a built-in corpus job: ``python -m tickmere.llm JOB DATA_DIR [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tickmere.llm import queries
from tickmere.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.license_findings,
        queries.simhash_groups,
        queries.repeated_substrings,
        queries.embedding_groups,
        queries.nearest_embeddings,
        queries.bpe_round_trip,
        queries.document_token_counts,
        queries.packed_sequences,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickmere.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="one of %(choices)s")
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing some",
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
