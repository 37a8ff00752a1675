from featurelab.cli import main

main()
