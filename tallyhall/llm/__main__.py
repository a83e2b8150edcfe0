"""Command-line entry point for the corpus jobs."""

from tallyhall.cli import main
from tallyhall.llm import queries

JOBS = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.language_report,
    queries.toxicity_report,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.stored_tokens,
    queries.packed_sequences,
    queries.nearest_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
