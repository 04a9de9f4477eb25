"""Run the corpus operators from the command line."""

import sys

from twinsite.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
