import sys

from studymart.cli import main

sys.exit(main())
