from leafline.cli import main

main()
