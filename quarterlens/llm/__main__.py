"""Run a corpus job by name: ``python -m quarterlens.llm --help``."""

from quarterlens.cli import main
from quarterlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
