"""Entry point for ``python -m quarterlens`` and for ``spark-submit``."""

from quarterlens.cli import main

if __name__ == "__main__":
    main()
