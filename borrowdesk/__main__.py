from borrowdesk.cli import main

main()
