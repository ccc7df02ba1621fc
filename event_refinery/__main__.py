"""Entry point for ``python -m event_refinery`` and ``spark-submit``."""

from event_refinery.cli import main

if __name__ == "__main__":
    main()
