from tillgrid.cli import main

main()
