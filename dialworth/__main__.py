from dialworth.cli import main

main()
