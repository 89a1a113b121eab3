"""Entry point of ``python -m cellwake`` and of ``spark-submit cellwake/__main__.py``."""

from cellwake.cli import main

if __name__ == "__main__":
    main()
