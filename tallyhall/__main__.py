import sys

from tallyhall.cli import main

sys.exit(main())
