from reelwire.llm.cli import main

main()
