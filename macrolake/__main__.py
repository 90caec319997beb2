import sys

from macrolake.cli import main

sys.exit(main())
