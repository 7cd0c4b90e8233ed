"""Command-line interface for the corpus queries."""

from collections.abc import Sequence

from musterkit import cli
from musterkit.llm import queries

JOBS = cli.discover_jobs(queries)
OPTIONS: cli.OptionSpecs = {
    "output_dir": cli.OPTIONS["output_dir"],
    "n_shards": {"type": int, "help": "number of shards"},
    "k": {"type": int, "help": "neighbours for each query"},
    "model_path": {"help": "a SentencePiece model; default: one in $TOKENIZER_DIR"},
    "count_links": {"action": "store_true", "help": "also count each document's links"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line and print the first rows of its result."""
    cli.main(argv, JOBS, OPTIONS)
