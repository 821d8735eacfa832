"""Entry point for ``python -m patchscout`` and ``spark-submit``."""

from patchscout.cli import main

if __name__ == "__main__":
    main()
