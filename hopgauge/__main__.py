"""Entry point for ``python -m hopgauge`` and ``spark-submit``."""

from hopgauge.cli import main

if __name__ == "__main__":
    main()
