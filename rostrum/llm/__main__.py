"""Entry point for `python -m rostrum.llm` and for `spark-submit`."""

from rostrum.cli import main
from rostrum.llm.jobs import AREAS

if __name__ == "__main__":
    main(areas=AREAS)
