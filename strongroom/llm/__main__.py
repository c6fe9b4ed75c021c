"""Run a corpus job from the command line: ``python -m strongroom.llm JOB FOLDER``."""

from strongroom.cli import main
from strongroom.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
