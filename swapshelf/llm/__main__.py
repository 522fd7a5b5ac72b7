"""Run a corpus job from the command line: `python -m swapshelf.llm <job> <source> [options]`."""

from swapshelf.cli import main
from swapshelf.llm import jobs
from swapshelf.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
