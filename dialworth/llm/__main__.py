from dialworth.llm.cli import main

main()
