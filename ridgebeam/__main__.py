"""Entry point for ``python -m ridgebeam`` and for spark-submit."""

from ridgebeam.cli import main

if __name__ == "__main__":
    main()
