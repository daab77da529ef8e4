"""Command-line interface for the corpus jobs: ``python -m amberline.llm JOB --data-dir DIR [options]``."""

from amberline.cli import build_parser, main
from amberline.jobs import discover_module_jobs
from amberline.llm import queries

if __name__ == "__main__":
    main(
        parser=build_parser(
            discover_module_jobs(queries),
            "amberline.llm",
            "Preparing text corpora for language models.",
        )
    )
