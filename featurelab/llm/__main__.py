"""CLI for the corpus jobs: ``python -m featurelab.llm JOB --data-dir DIR [options]``."""

from featurelab.cli import main

main(packages=["llm.jobs", "llm.exports"])
