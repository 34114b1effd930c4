from reelwire.cli import main

raise SystemExit(main())
