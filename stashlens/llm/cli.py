"""Command-line interface: ``python -m stashlens.llm <job> <data_dir> [options]``."""

from collections.abc import Sequence

from stashlens.cli import build_job_parser, run_command
from stashlens.jobs import discover_jobs
from stashlens.llm import queries

_OPTION_HELP = {
    "context_tokens": "most tokens that fit the model's context",
    "model_file": "stored model to score with; if there is none, one is fitted and saved there",
    "output_dir": "folder that keeps the versions of the slot map",
    "proof_file": "stored vocabulary to count with; if there is none, it is proved and saved there",
    "shards": "number of shards",
    "tokenizer_file": "SentencePiece model; else the default one in the folder TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> None:
    description = "Preparing a text corpus for training language models."
    run_command(
        build_job_parser(
            "stashlens.llm", description, discover_jobs(queries), _OPTION_HELP
        ),
        argv,
    )
