"""Restartable pipeline from the post feed to an archive and its two reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.jobs.post_reports import run_post_reports
from marketlens.operators.deliveries import labelled_mentions, mentionable_tags
from marketlens.operators.posts import REPORT_DAYS, TimeRange
from marketlens.sources.post_archive import to_archive_entries
from marketlens.streaming.ingest import archive_posts


def run_sentiment(
    deliveries: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    output: str,
    span: TimeRange = REPORT_DAYS,
) -> DataFrame:
    """Archive the posts available in a delivery stream, write both reports and return a summary.

    On restart, ingestion resumes from its checkpoint. A completed report is reused unless the
    archive has grown or the report's settings have changed.
    """
    archive = archive_posts(
        labelled_mentions(deliveries, watchlist, lexicon), output
    ).finish()
    return run_post_reports(
        to_archive_entries(archive),
        mentionable_tags(watchlist),
        stop_words,
        output,
        span,
        edition=f"{archive.count()} posts",
    )
