from spokeflow.cli import main

main()
