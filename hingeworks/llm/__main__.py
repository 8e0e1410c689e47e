from hingeworks.llm.cli import main

main()
