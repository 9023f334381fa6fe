from gageledger.cli import main

main()
