"""Entry point for ``python -m quotelake`` and ``spark-submit quotelake/__main__.py``."""

from quotelake.cli import main

main()
