from propensa.cli import main

main()
