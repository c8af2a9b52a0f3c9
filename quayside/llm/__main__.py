"""CLI entry point for the corpus jobs: ``python -m quayside.llm JOB INPUT [options]``."""

from quayside.cli import build_parser, main
from quayside.llm import queries

GROUPS = {
    "Filtering": (
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.secret_findings,
    ),
    "Deduplication": (queries.near_duplicate_groups, queries.repeated_passages),
    "Mixing and tokenizing": (
        queries.source_mix,
        queries.token_round_trip,
        queries.stored_tokens,
    ),
}

if __name__ == "__main__":
    main(parser=build_parser(GROUPS, "quayside.llm"))
