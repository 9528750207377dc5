"""``python -m faultboard JOB --tables FOLDER ...``"""

import sys

from faultboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
