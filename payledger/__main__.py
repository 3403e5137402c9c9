from payledger.cli import main

main()
