"""Entry point for ``python -m doorstep`` and for spark-submit."""

from doorstep.cli import main

if __name__ == "__main__":
    main()
