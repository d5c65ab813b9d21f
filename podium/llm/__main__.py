from podium.llm.cli import main

main()
