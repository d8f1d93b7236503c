from wardloom.cli import main

main()
