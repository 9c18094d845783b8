import sys

from daymark.cli import main

main(sys.argv[1:])
