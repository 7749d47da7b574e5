"""Entry point for ``python -m fleetledger`` and ``spark-submit``."""

from fleetledger.cli import main

if __name__ == "__main__":
    main()
