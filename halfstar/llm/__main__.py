"""Command-line interface: ``python -m halfstar.llm <job> <data folder> <output folder>``."""

from halfstar import cli
from halfstar.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.filter_page_urls,
        jobs.archive_pages,
        jobs.deduplicate_web_archives,
        jobs.classify_quality,
        jobs.apply_quality_rules,
        jobs.drop_common_lines,
        jobs.group_near_duplicates,
        jobs.find_benchmark_leaks,
        jobs.search_benchmark_items,
        jobs.count_document_tokens,
        jobs.render_conversations,
        jobs.pack_documents,
        jobs.shard_documents,
        jobs.publish_manifest,
        jobs.verify_documents,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS)
