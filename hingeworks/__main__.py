from hingeworks.cli import main

main()
