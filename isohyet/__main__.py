from isohyet.cli import main

main()
