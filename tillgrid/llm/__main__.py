"""Run one text job on a folder of Parquet tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillgrid.llm import queries
from tillgrid.session import get_session

JOBS = {
    job.__name__: job
    for job in (
        queries.language_predictions,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.url_verdicts,
        queries.license_scan,
        queries.deduplicated_lines,
        queries.near_duplicate_components,
        queries.benchmark_contamination,
        queries.benchmark_links,
        queries.filter_interactions,
        queries.embedding_neighbours,
        queries.repaired_conversations,
        queries.chat_perspectives,
        queries.sentencepiece_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillgrid.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument(
        "output", help="the folder for the result, which must not exist yet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
