"""``python -m curbline.llm`` runs the corpus jobs from the command line."""

from curbline.catalog import discover_jobs
from curbline.cli import main
from curbline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
