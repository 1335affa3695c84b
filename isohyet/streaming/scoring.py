"""Score a stream of requests with a saved model."""

from pyspark.sql import DataFrame

from isohyet.models import scoring
from isohyet.models.bundle import load_bundle
from isohyet.sources.tables import table_path
from isohyet.streaming.sinks import StreamingTable, append_to_table


def start_scoring(
    requests: DataFrame, bundle_path: str, output: str, every: str | None = None
) -> tuple[StreamingTable, StreamingTable]:
    """Score requests and append to ``responses`` and ``rejects``. The model is loaded once."""
    model = load_bundle(requests.sparkSession, bundle_path)
    return (
        append_to_table(
            scoring.responses(requests, model), table_path(output, "responses"), every
        ),
        append_to_table(
            scoring.rejects(requests), table_path(output, "rejects"), every
        ),
    )
