from landledger.cli import main

main()
