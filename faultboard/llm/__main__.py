"""``python -m faultboard.llm QUERY --tables FOLDER ...``"""

import sys

from faultboard.cli import main
from faultboard.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(jobs=QUERIES))
