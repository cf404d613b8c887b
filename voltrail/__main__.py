from voltrail.cli import main

main()
