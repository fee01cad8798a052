"""Entry point for ``python -m chalkline`` and ``spark-submit chalkline/__main__.py``."""

from chalkline.cli import main

if __name__ == "__main__":
    main()
