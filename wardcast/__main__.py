import sys

from wardcast.cli import main

sys.exit(main())
